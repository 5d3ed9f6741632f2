-- DuckDB SQL stating the rows of release_lag_weighted_histogram; tables are views named after the tables.
WITH m AS (
  SELECT movieId, TRY_CAST(regexp_extract(title, '^(.*?)\s*\((\d{4})\)$', 2) AS INTEGER) AS release_year FROM movies
), j AS (
  SELECT r.userId, r.movieId, r.rating, r.timestamp, m.release_year, CAST(year(epoch_ms(CAST(r.timestamp AS BIGINT) * 1000)) AS INTEGER) AS rating_year
  FROM ratings r JOIN m ON r.movieId = m.movieId
), l AS (
  SELECT *, rating_year - release_year AS release_to_rating_year FROM j
), c AS (
  SELECT release_to_rating_year AS lag, count(*) AS n FROM l
  WHERE release_to_rating_year IS NOT NULL AND release_to_rating_year <> -1 GROUP BY release_to_rating_year
), vals AS (SELECT CAST(lag AS DOUBLE) AS v, n AS w FROM c), ext AS (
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
SELECT bins.bin, bins.e_lo AS lo, bins.e_hi AS hi, CAST(coalesce(sum(vals.w), 0) AS BIGINT) AS count
FROM bins LEFT JOIN vals
  ON vals.v >= bins.e_lo AND (vals.v < bins.e_hi OR (bins.bin = 49 AND vals.v <= bins.top))
GROUP BY bins.bin, bins.e_lo, bins.e_hi
ORDER BY bins.bin
