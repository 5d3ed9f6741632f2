-- DuckDB SQL stating the rows of popular_titles; tables are views named after the tables.
WITH m AS (
  SELECT movieId, CASE WHEN regexp_extract(title, '^(.*?)\s*\((\d{4})\)\s*$', 1) = '' THEN title ELSE regexp_extract(title, '^(.*?)\s*\((\d{4})\)\s*$', 1) END AS title FROM movies
), j AS (
  SELECT m.title, r.rating FROM ratings r JOIN m ON r.movieId = m.movieId
), s AS (
  SELECT title, min(rating) AS min_rating, avg(rating) AS avg_rating, max(rating) AS max_rating,
         CAST(count(rating) AS BIGINT) AS rating_cnt
  FROM j GROUP BY title
)
SELECT * FROM s WHERE avg_rating >= 3.5 AND rating_cnt > 20 ORDER BY rating_cnt DESC, title ASC NULLS FIRST
