-- DuckDB SQL stating the rows of ratings_reference_check; tables are views named after the tables.
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE rating IS NULL) AS BIGINT) AS null_rating,
       CAST(count(*) FILTER (WHERE rating IS NOT NULL AND NOT (rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2))) AS BIGINT) AS off_grid_rating,
       CAST(count(*) FILTER (WHERE movieId NOT IN (SELECT movieId FROM movies)) AS BIGINT) AS unknown_movie,
       CAST(count(*) FILTER (WHERE userId NOT IN (SELECT userId FROM users)) AS BIGINT) AS unknown_user,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS BIGINT) AS repeated_rows
FROM ratings
