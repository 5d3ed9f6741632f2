-- DuckDB SQL stating the rows of distinct_genres; tables are views named after the tables.
SELECT DISTINCT unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL ORDER BY genre
