-- DuckDB SQL stating the rows of movie_tag_counts; tables are views named after the tables.
SELECT movieId, CAST(count(tag) AS BIGINT) AS tag_cnt, CAST(count(DISTINCT userId) AS BIGINT) AS user_cnt
FROM tags GROUP BY movieId ORDER BY tag_cnt DESC, movieId
