-- DuckDB SQL stating the rows of title_year_strict; tables are views named after the tables.
SELECT movieId, regexp_extract(title, '^(.*?)\s*\((\d{4})\)$', 1) AS title, regexp_extract(title, '^(.*?)\s*\((\d{4})\)$', 2) AS year, genres FROM movies
