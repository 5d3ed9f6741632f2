-- DuckDB SQL stating the rows of xy_column_extent; tables are views named after the tables.
SELECT series, min(X) AS x_min, max(X) AS x_max, min(Y) AS y_min, max(Y) AS y_max,
       CAST(count(*) AS BIGINT) AS rows
FROM xy_points GROUP BY series ORDER BY series
