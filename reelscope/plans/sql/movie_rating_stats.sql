-- DuckDB SQL stating the rows of movie_rating_stats; tables are views named after the tables.
WITH m AS (
  SELECT movieId, CASE WHEN regexp_extract(title, '^(.*?)\s*\((\d{4})\)\s*$', 1) = '' THEN title ELSE regexp_extract(title, '^(.*?)\s*\((\d{4})\)\s*$', 1) END AS title FROM movies
)
SELECT m.movieId, m.title, min(r.rating) AS min_rating, avg(r.rating) AS avg_rating, max(r.rating) AS max_rating,
       CAST(count(r.rating) AS BIGINT) AS rating_cnt
FROM ratings r JOIN m ON r.movieId = m.movieId
GROUP BY m.movieId, m.title
ORDER BY rating_cnt DESC, m.movieId
