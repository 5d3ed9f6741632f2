-- DuckDB SQL stating the rows of monthly_average_rating; tables are views named after the tables.
SELECT CAST(year(epoch_ms(CAST(timestamp AS BIGINT) * 1000)) AS INTEGER) AS year, CAST(month(epoch_ms(CAST(timestamp AS BIGINT) * 1000)) AS INTEGER) AS month, avg(rating) AS avg_rating, CAST(count(rating) AS BIGINT) AS rating_cnt
FROM ratings GROUP BY year, month ORDER BY year, month
