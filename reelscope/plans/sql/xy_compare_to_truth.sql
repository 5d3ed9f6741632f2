-- DuckDB SQL stating the rows of xy_compare_to_truth; tables are views named after the tables.
WITH f AS (SELECT * FROM xy_points WHERE X IS NOT NULL AND Y IS NOT NULL), m AS (
  SELECT series, count(*) AS n, avg(X) AS mx, avg(Y) AS my, stddev_pop(X) AS sx, stddev_pop(Y) AS sy,
         covar_pop(X, Y) AS cxy, min(X) AS x_min, max(X) AS x_max
  FROM f GROUP BY series
), rr AS (
  SELECT *,
         CASE WHEN sx > 0 AND sy > 0 THEN greatest(least(cxy / (sx * sy), 1.0), -1.0) ELSE 0.0 END AS r
  FROM m
), w AS (
  SELECT *, CASE WHEN sx IS NULL OR sx = 0 OR sy = 0 THEN 0.0
                 ELSE sign(r) * greatest(abs(r) - CAST(0.3 AS DOUBLE) * CAST(0.8 AS DOUBLE) / sy, 0.0) / (1.0 + CAST(0.3 AS DOUBLE) * (1.0 - CAST(0.8 AS DOUBLE)) / sy) END AS w
  FROM rr
), lines AS (
  SELECT *, CASE WHEN sx IS NULL OR sx = 0 OR sy = 0 THEN 0.0 ELSE w * sy / sx END AS slope FROM w
), lines2 AS (
  SELECT *, my - slope * mx AS intercept FROM lines
)
SELECT f.series, f.row_no, f.X, f.Y, l.intercept + l.slope * f.X AS prediction,
       s.a0 + s.a1 * f.X + s.a2 * f.X * f.X AS y_true
FROM f JOIN lines2 l ON f.series = l.series LEFT JOIN xy_series s ON f.series = s.series
