-- DuckDB SQL stating the rows of genre_lists; tables are views named after the tables.
SELECT movieId, string_split(genres, '|') AS genre FROM movies
