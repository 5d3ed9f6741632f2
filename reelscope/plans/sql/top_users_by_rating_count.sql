-- DuckDB SQL stating the rows of top_users_by_rating_count; tables are views named after the tables.
SELECT u.email, avg(r.rating) AS avg_rating, CAST(count(r.rating) AS BIGINT) AS rating_cnt
FROM users u JOIN ratings r ON u.userId = r.userId
GROUP BY u.email ORDER BY rating_cnt DESC, u.email ASC NULLS FIRST
LIMIT 20
