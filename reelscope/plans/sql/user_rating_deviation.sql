-- DuckDB SQL stating the rows of user_rating_deviation; tables are views named after the tables.
WITH m AS (
  SELECT movieId, avg(rating) AS movie_mean FROM ratings GROUP BY movieId
), j AS (
  SELECT r.userId, r.rating, CASE WHEN r.rating IS NOT NULL THEN m.movie_mean END AS movie_mean
  FROM ratings r JOIN m ON r.movieId = m.movieId
)
SELECT userId, avg(rating) AS avg_rating, avg(movie_mean) AS movie_mean,
       avg(rating) - avg(movie_mean) AS deviation, CAST(count(rating) AS BIGINT) AS rating_cnt
FROM j GROUP BY userId
