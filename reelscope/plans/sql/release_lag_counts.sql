-- DuckDB SQL stating the rows of release_lag_counts; tables are views named after the tables.
WITH m AS (
  SELECT movieId, TRY_CAST(regexp_extract(title, '^(.*?)\s*\((\d{4})\)$', 2) AS INTEGER) AS release_year FROM movies
), j AS (
  SELECT r.userId, r.movieId, r.rating, r.timestamp, m.release_year, CAST(year(epoch_ms(CAST(r.timestamp AS BIGINT) * 1000)) AS INTEGER) AS rating_year
  FROM ratings r JOIN m ON r.movieId = m.movieId
), l AS (
  SELECT *, rating_year - release_year AS release_to_rating_year FROM j
)
SELECT release_to_rating_year, CAST(count(*) AS BIGINT) AS count FROM l
WHERE release_to_rating_year IS NOT NULL AND release_to_rating_year <> -1
GROUP BY release_to_rating_year ORDER BY release_to_rating_year
