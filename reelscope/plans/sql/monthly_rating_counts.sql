-- DuckDB SQL stating the rows of monthly_rating_counts; tables are views named after the tables.
WITH c AS (
  SELECT CAST(year(epoch_ms(CAST(timestamp AS BIGINT) * 1000)) AS INTEGER) AS year, CAST(month(epoch_ms(CAST(timestamp AS BIGINT) * 1000)) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS count FROM ratings GROUP BY year, month
)
SELECT year, month, count, CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR) AS label,
       CAST(year AS DOUBLE) + CAST(month - 1 AS DOUBLE) / 12 AS t
FROM c ORDER BY year, month
