-- DuckDB SQL stating the rows of histogram_avg_rating; tables are views named after the tables.
WITH m AS (
  SELECT movieId, CASE WHEN regexp_extract(title, '^(.*?)\s*\((\d{4})\)\s*$', 1) = '' THEN title ELSE regexp_extract(title, '^(.*?)\s*\((\d{4})\)\s*$', 1) END AS title FROM movies
), j AS (
  SELECT m.title, r.rating FROM ratings r JOIN m ON r.movieId = m.movieId
), s AS (
  SELECT title, min(rating) AS min_rating, avg(rating) AS avg_rating, max(rating) AS max_rating,
         CAST(count(rating) AS BIGINT) AS rating_cnt
  FROM j GROUP BY title
), vals AS (SELECT CAST(avg_rating AS DOUBLE) AS v FROM s WHERE rating_cnt >= 0 AND avg_rating IS NOT NULL AND NOT isnan(avg_rating)), ext AS (
  SELECT min(v) AS vmin, max(v) AS vmax, count(*) AS n FROM vals
), rng AS (
  SELECT CASE WHEN n = 0 THEN 0.0 WHEN vmin = vmax THEN vmin - 0.5 ELSE vmin END AS lo,
         CASE WHEN n = 0 THEN 1.0 WHEN vmin = vmax THEN vmax + 0.5 ELSE vmax END AS hi
  FROM ext
), bins AS (
  SELECT CAST(i AS INTEGER) AS bin,
         lo + (CAST(i AS DOUBLE) * (hi - lo)) / 50.0 AS e_lo,
         lo + (CAST(i + 1 AS DOUBLE) * (hi - lo)) / 50.0 AS e_hi,
         hi AS top
  FROM rng, range(50) t(i)
)
SELECT bins.bin, bins.e_lo AS lo, bins.e_hi AS hi, CAST(count(vals.v) AS BIGINT) AS count
FROM bins LEFT JOIN vals
  ON vals.v >= bins.e_lo AND (vals.v < bins.e_hi OR (bins.bin = 49 AND vals.v <= bins.top))
GROUP BY bins.bin, bins.e_lo, bins.e_hi
ORDER BY bins.bin
