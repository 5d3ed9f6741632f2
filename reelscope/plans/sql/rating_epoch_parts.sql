-- DuckDB SQL stating the rows of rating_epoch_parts; tables are views named after the tables.
SELECT userId, movieId, rating, timestamp,
       strftime(epoch_ms(CAST(timestamp AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S') AS datetime,
       CAST(year(epoch_ms(CAST(timestamp AS BIGINT) * 1000)) AS INTEGER) AS year, CAST(month(epoch_ms(CAST(timestamp AS BIGINT) * 1000)) AS INTEGER) AS month, CAST(day(epoch_ms(CAST(timestamp AS BIGINT) * 1000)) AS INTEGER) AS day
FROM ratings
