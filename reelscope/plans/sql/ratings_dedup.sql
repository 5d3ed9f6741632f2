-- DuckDB SQL stating the rows of ratings_dedup; tables are views named after the tables.
SELECT DISTINCT userId, movieId, rating, timestamp FROM ratings
