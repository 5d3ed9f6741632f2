-- DuckDB SQL stating the rows of title_rating_trend; tables are views named after the tables.
WITH m AS (
  SELECT movieId, CASE WHEN regexp_extract(title, '^(.*?)\s*\((\d{4})\)\s*$', 1) = '' THEN title ELSE regexp_extract(title, '^(.*?)\s*\((\d{4})\)\s*$', 1) END AS title FROM movies
)
SELECT m.title, CAST(year(epoch_ms(CAST(r.timestamp AS BIGINT) * 1000)) AS INTEGER) AS rating_year, avg(r.rating) AS avg_rating,
       CAST(count(r.rating) AS BIGINT) AS rating_cnt
FROM ratings r JOIN m ON r.movieId = m.movieId
GROUP BY m.title, rating_year
ORDER BY m.title ASC NULLS FIRST, rating_year
