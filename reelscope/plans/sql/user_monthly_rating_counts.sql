-- DuckDB SQL stating the rows of user_monthly_rating_counts; tables are views named after the tables.
SELECT userId, CAST(year(epoch_ms(CAST(timestamp AS BIGINT) * 1000)) AS INTEGER) AS year, CAST(month(epoch_ms(CAST(timestamp AS BIGINT) * 1000)) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS count
FROM ratings GROUP BY userId, year, month
