-- DuckDB SQL stating the rows of movie_rating_rows; tables are views named after the tables.
SELECT m.movieId, CASE WHEN regexp_extract(m.title, '^(.*?)\s*\((\d{4})\)\s*$', 1) = '' THEN m.title ELSE regexp_extract(m.title, '^(.*?)\s*\((\d{4})\)\s*$', 1) END AS title, regexp_extract(m.title, '^(.*?)\s*\((\d{4})\)$', 2) AS year, m.genres,
       r.userId, r.rating, r.timestamp
FROM ratings r JOIN movies m ON r.movieId = m.movieId
