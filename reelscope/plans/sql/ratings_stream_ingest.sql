-- DuckDB SQL stating the rows of ratings_stream_ingest; tables are views named after the tables.
SELECT userId, movieId, rating, timestamp FROM ratings
