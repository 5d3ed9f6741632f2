-- DuckDB SQL stating the rows of monthly_distinct_raters; tables are views named after the tables.
SELECT CAST(year(epoch_ms(CAST(timestamp AS BIGINT) * 1000)) AS INTEGER) AS year, CAST(month(epoch_ms(CAST(timestamp AS BIGINT) * 1000)) AS INTEGER) AS month, CAST(count(DISTINCT userId) AS BIGINT) AS raters
FROM ratings GROUP BY year, month ORDER BY year, month
