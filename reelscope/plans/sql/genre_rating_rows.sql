-- DuckDB SQL stating the rows of genre_rating_rows; tables are views named after the tables.
WITH g AS (
  SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL
), j AS (
  SELECT r.userId, r.movieId, r.rating, r.timestamp, g.genre FROM ratings r JOIN g ON r.movieId = g.movieId
)
SELECT userId, movieId, rating, timestamp, genre FROM j
