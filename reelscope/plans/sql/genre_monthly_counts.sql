-- DuckDB SQL stating the rows of genre_monthly_counts; tables are views named after the tables.
WITH g AS (
  SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL
), j AS (
  SELECT r.userId, r.movieId, r.rating, r.timestamp, g.genre FROM ratings r JOIN g ON r.movieId = g.movieId
)
SELECT genre, CAST(year(epoch_ms(CAST(timestamp AS BIGINT) * 1000)) AS INTEGER) AS year, CAST(month(epoch_ms(CAST(timestamp AS BIGINT) * 1000)) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS count
FROM j GROUP BY genre, year, month ORDER BY genre, year, month
