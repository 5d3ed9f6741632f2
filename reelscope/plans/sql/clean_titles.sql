-- DuckDB SQL stating the rows of clean_titles; tables are views named after the tables.
SELECT movieId, CASE WHEN regexp_extract(title, '^(.*?)\s*\((\d{4})\)\s*$', 1) = '' THEN title ELSE regexp_extract(title, '^(.*?)\s*\((\d{4})\)\s*$', 1) END AS title, regexp_extract(title, '^(.*?)\s*\((\d{4})\)$', 2) AS year FROM movies
