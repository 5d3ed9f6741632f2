-- DuckDB SQL stating the rows of global_average_rating; tables are views named after the tables.
SELECT avg(rating) AS avg_rating FROM ratings
