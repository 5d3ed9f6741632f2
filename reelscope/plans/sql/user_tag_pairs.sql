-- DuckDB SQL stating the rows of user_tag_pairs; tables are views named after the tables.
SELECT u.email, t.tag FROM users u JOIN tags t ON u.userId = t.userId
