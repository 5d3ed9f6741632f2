-- DuckDB SQL stating the rows of xy_durbin_watson; tables are views named after the tables.
WITH f AS (SELECT * FROM xy_points WHERE X IS NOT NULL AND Y IS NOT NULL), m AS (
  SELECT series, count(*) AS n, avg(X) AS mx, avg(Y) AS my,
         regr_sxx(Y, X) AS sxx, regr_sxy(Y, X) AS sxy, regr_syy(Y, X) AS syy, sum(X * X) AS sum_x2
  FROM f GROUP BY series
), b AS (
  SELECT *, CASE WHEN sxx > 0 THEN sxy / sxx END AS b1 FROM m
), b2 AS (
  SELECT *, CASE WHEN sxx > 0 THEN my - b1 * mx END AS b0,
            CASE WHEN sxx > 0 THEN greatest(syy - b1 * sxy, 0.0) END AS sse
  FROM b
), e AS (
  SELECT f.series, f.row_no, f.Y - b2.b0 - b2.b1 * f.X AS e FROM f JOIN b2 ON f.series = b2.series WHERE b2.b1 IS NOT NULL
), d AS (
  SELECT series, e - lag(e) OVER (PARTITION BY series ORDER BY row_no) AS d FROM e
), num AS (
  SELECT series, sum(d * d) AS s FROM d GROUP BY series
)
SELECT b2.series, CAST(b2.n AS BIGINT) AS n,
       CASE WHEN b2.n >= 2 AND b2.sse > 0 THEN coalesce(num.s, 0.0) / b2.sse END AS dw
FROM b2 LEFT JOIN num ON b2.series = num.series ORDER BY b2.series
