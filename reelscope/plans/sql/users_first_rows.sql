-- DuckDB SQL stating the rows of users_first_rows; tables are views named after the tables.
SELECT userId, foreName, surName, email FROM users ORDER BY userId LIMIT 20
