-- DuckDB SQL stating the rows of latest_rating_per_pair; tables are views named after the tables.
WITH mx AS (
  SELECT userId, movieId, max(timestamp) AS timestamp FROM ratings GROUP BY userId, movieId
)
SELECT mx.userId, mx.movieId, max(r.rating) AS rating, mx.timestamp
FROM mx JOIN ratings r ON r.userId = mx.userId AND r.movieId = mx.movieId AND r.timestamp = mx.timestamp
GROUP BY mx.userId, mx.movieId, mx.timestamp
