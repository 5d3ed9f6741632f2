-- DuckDB SQL stating the rows of movie_genre_rows; tables are views named after the tables.
SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL
