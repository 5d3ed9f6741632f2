-- DuckDB SQL stating the rows of user_cohort_retention; tables are views named after the tables.
WITH a AS (
  SELECT DISTINCT userId, year(make_timestamp(timestamp * 1000000)) * 12 + month(make_timestamp(timestamp * 1000000)) - 1 AS m FROM ratings
), c AS (SELECT userId, min(m) AS m0 FROM a GROUP BY userId), s AS (SELECT m0, count(*) AS cohort_size FROM c GROUP BY m0)
SELECT CAST(m0 // 12 AS INTEGER) AS cohort_year, CAST(m0 % 12 + 1 AS INTEGER) AS cohort_month, CAST(m - m0 AS INTEGER) AS months_since,
       count(*) AS users, cohort_size, count(*) / cohort_size AS retention
FROM a JOIN c USING (userId) JOIN s USING (m0) GROUP BY m0, m, cohort_size
