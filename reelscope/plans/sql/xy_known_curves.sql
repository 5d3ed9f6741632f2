-- DuckDB SQL stating the rows of xy_known_curves; tables are views named after the tables.
WITH d AS (
  SELECT series, unnest([{'curve': 'line', 'd': Y - (CAST(2.37 AS DOUBLE) * X + 7)}, {'curve': 'parabola', 'd': Y - (CAST(-1.5 AS DOUBLE) * X * X + 3 * X + 4)},
                         {'curve': 'arch', 'd': Y - (-10 * X * X + 500 * X - 25)}, {'curve': 'cubic', 'd': Y - (X * X * X - 2 * X * X)},
                         {'curve': 'wave', 'd': Y - (5 + 4 * sin(X))}], recursive := true)
  FROM xy_points WHERE X IS NOT NULL AND Y IS NOT NULL
), e AS (
  SELECT series, curve, count(*) AS n, avg(d) AS bias, sqrt(avg(d * d)) AS rmse, max(abs(d)) AS max_error FROM d GROUP BY series, curve
)
SELECT *, row_number() OVER (PARTITION BY series ORDER BY rmse, curve) = 1 AS closest FROM e
