-- DuckDB SQL stating the rows of monthly_title_chart; tables are views named after the tables.
WITH m AS (
  SELECT movieId, CASE WHEN regexp_extract(title, '^(.*?)\s*\((\d{4})\)\s*$', 1) = '' THEN title ELSE regexp_extract(title, '^(.*?)\s*\((\d{4})\)\s*$', 1) END AS title FROM movies
), c AS (
  SELECT m.title, year(t) * 12 + month(t) - 1 AS m_no, count(*) AS rating_cnt
  FROM (SELECT movieId, make_timestamp(timestamp * 1000000) AS t FROM ratings WHERE rating IS NOT NULL) r JOIN m ON r.movieId = m.movieId
  GROUP BY ALL
), p AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY m_no ORDER BY rating_cnt DESC, title ASC NULLS FIRST) AS INT) AS rank FROM c
)
SELECT CAST(p.m_no // 12 AS INT) AS year, CAST(p.m_no % 12 + 1 AS INT) AS month, p.rank, p.title, p.rating_cnt, b.rank AS previous_rank
FROM p LEFT JOIN p b ON b.m_no = p.m_no - 1 AND b.title IS NOT DISTINCT FROM p.title
WHERE p.rank <= 10
