-- DuckDB SQL stating the rows of rating_value_counts; tables are views named after the tables.
SELECT rating, CAST(count(*) AS BIGINT) AS count FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST
