-- DuckDB SQL stating the rows of ratings_validation; tables are views named after the tables.
SELECT userId, movieId, rating, timestamp FROM ratings
WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2)
  AND movieId IN (SELECT movieId FROM movies) AND userId IN (SELECT userId FROM users)
