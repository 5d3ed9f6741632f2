-- DuckDB SQL stating the rows of user_tag_strings; tables are views named after the tables.
SELECT u.email,
       coalesce(array_to_string(list_sort(list(t.tag) FILTER (WHERE t.tag IS NOT NULL)), ' '), '') AS tags
FROM users u JOIN tags t ON u.userId = t.userId
GROUP BY u.email
