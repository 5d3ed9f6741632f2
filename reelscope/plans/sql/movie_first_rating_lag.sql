-- DuckDB SQL stating the rows of movie_first_rating_lag; tables are views named after the tables.
WITH r AS (
  SELECT movieId, timestamp AS t, row_number() OVER (PARTITION BY movieId ORDER BY timestamp) AS place
  FROM (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL)
)
SELECT movieId, min(t) AS first_at, max(t) FILTER (WHERE place = 100) AS hundredth_at,
       (max(t) FILTER (WHERE place = 100) - min(t)) / 86400 AS days
FROM r GROUP BY movieId
