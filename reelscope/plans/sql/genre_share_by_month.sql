-- DuckDB SQL stating the rows of genre_share_by_month; tables are views named after the tables.
WITH j AS (
  SELECT r.movieId, m.genres, CAST(year(epoch_ms(CAST(r.timestamp AS BIGINT) * 1000)) AS INTEGER) AS year, CAST(month(epoch_ms(CAST(r.timestamp AS BIGINT) * 1000)) AS INTEGER) AS month
  FROM ratings r JOIN movies m ON r.movieId = m.movieId
), totals AS (
  SELECT year, month, CAST(count(*) AS BIGINT) AS month_ratings FROM j GROUP BY year, month
), g AS (
  SELECT unnest(string_split(genres, '|')) AS genre, year, month FROM j WHERE genres IS NOT NULL
), c AS (
  SELECT genre, year, month, CAST(count(*) AS BIGINT) AS count FROM g GROUP BY genre, year, month
)
SELECT c.genre, c.year, c.month, c.count, t.month_ratings, CAST(c.count AS DOUBLE) / t.month_ratings AS share
FROM c JOIN totals t ON c.year = t.year AND c.month = t.month
ORDER BY c.genre, c.year, c.month
