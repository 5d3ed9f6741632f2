-- DuckDB SQL stating the rows of xy_residual_normality; tables are views named after the tables.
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
), c AS (
  SELECT series, avg(e) AS me FROM e GROUP BY series
), mom AS (
  SELECT e.series, avg(power(e.e - c.me, 2)) AS m2, avg(power(e.e - c.me, 3)) AS m3, avg(power(e.e - c.me, 4)) AS m4
  FROM e JOIN c ON e.series = c.series GROUP BY e.series
), sk AS (
  SELECT b2.series, CAST(b2.n AS DOUBLE) AS n,
         CASE WHEN mom.m2 > 0 THEN mom.m3 / power(mom.m2, 1.5) END AS skew,
         CASE WHEN mom.m2 > 0 THEN mom.m4 / (mom.m2 * mom.m2) END AS kurtosis
  FROM b2 LEFT JOIN mom ON b2.series = mom.series
), z AS (
  SELECT *,
    skew * sqrt((n + 1) * (n + 3) / (6.0 * (n - 2))) AS yv,
    3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) AS beta2,
    (kurtosis - 3.0 * (n - 1) / (n + 1)) / sqrt(24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))) AS u,
    6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS g
  FROM sk WHERE n >= 8
), z2 AS (
  SELECT *, sqrt(2.0 * (beta2 - 1)) - 1 AS w2, 6.0 + 8.0 / g * (2.0 / g + sqrt(1.0 + 4.0 / (g * g))) AS a FROM z
), om AS (
  SELECT series,
    power(ln(yv * sqrt((w2 - 1) / 2.0) + sqrt(power(yv * sqrt((w2 - 1) / 2.0), 2) + 1)) / sqrt(ln(w2) / 2.0), 2)
    + power((1.0 - 2.0 / (9.0 * a) - cbrt((1.0 - 2.0 / a) / (1.0 + u * sqrt(2.0 / (a - 4.0))))) / sqrt(2.0 / (9.0 * a)), 2) AS omnibus
  FROM z2
)
SELECT sk.series, CAST(sk.n AS BIGINT) AS n, sk.skew, sk.kurtosis,
       sk.n / 6.0 * (sk.skew * sk.skew + (sk.kurtosis - 3.0) * (sk.kurtosis - 3.0) / 4.0) AS jarque_bera,
       exp(-(sk.n / 6.0 * (sk.skew * sk.skew + (sk.kurtosis - 3.0) * (sk.kurtosis - 3.0) / 4.0)) / 2.0) AS jb_pvalue,
       om.omnibus, exp(-om.omnibus / 2.0) AS omnibus_pvalue
FROM sk LEFT JOIN om ON sk.series = om.series ORDER BY sk.series
