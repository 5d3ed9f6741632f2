-- DuckDB SQL stating the rows of genre_rating_stats; tables are views named after the tables.
WITH g AS (
  SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL
), j AS (
  SELECT r.userId, r.movieId, r.rating, r.timestamp, g.genre FROM ratings r JOIN g ON r.movieId = g.movieId
), s AS (
  SELECT genre, min(rating) AS min_rating, avg(rating) AS avg_rating, max(rating) AS max_rating,
         CAST(count(rating) AS BIGINT) AS rating_cnt
  FROM j GROUP BY genre
)
SELECT * FROM s ORDER BY rating_cnt DESC, genre
