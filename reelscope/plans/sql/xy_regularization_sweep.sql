-- DuckDB SQL stating the rows of xy_regularization_sweep; tables are views named after the tables.
WITH f AS (SELECT * FROM xy_points WHERE X IS NOT NULL AND Y IS NOT NULL), m AS (
  SELECT series, count(*) AS n, avg(X) AS mx, avg(Y) AS my, stddev_pop(X) AS sx, stddev_pop(Y) AS sy,
         covar_pop(X, Y) AS cxy, min(X) AS x_min, max(X) AS x_max
  FROM f GROUP BY series
), rr AS (
  SELECT *, CAST(rp AS DOUBLE) AS reg_param,
         CASE WHEN sx > 0 AND sy > 0 THEN greatest(least(cxy / (sx * sy), 1.0), -1.0) ELSE 0.0 END AS r
  FROM m, (VALUES (0.3), (10.0), (20.0), (50.0), (100.0)) regs(rp)
), w AS (
  SELECT *, CASE WHEN sx IS NULL OR sx = 0 OR sy = 0 THEN 0.0
                 ELSE sign(r) * greatest(abs(r) - reg_param * CAST(0.8 AS DOUBLE) / sy, 0.0) / (1.0 + reg_param * (1.0 - CAST(0.8 AS DOUBLE)) / sy) END AS w
  FROM rr
), lines AS (
  SELECT *, CASE WHEN sx IS NULL OR sx = 0 OR sy = 0 THEN 0.0 ELSE w * sy / sx END AS slope FROM w
), lines2 AS (
  SELECT *, my - slope * mx AS intercept FROM lines
), res AS (
  SELECT l.series, l.reg_param, l.slope, l.intercept, f.Y, l.my, f.Y - (l.intercept + l.slope * f.X) AS e
  FROM f JOIN lines2 l ON f.series = l.series
)
SELECT series, reg_param, slope, intercept,
       CASE WHEN sum((Y - my) * (Y - my)) > 0 THEN 1.0 - sum(e * e) / sum((Y - my) * (Y - my)) END AS r2
FROM res GROUP BY series, reg_param, slope, intercept ORDER BY series, reg_param
