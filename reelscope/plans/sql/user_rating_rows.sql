-- DuckDB SQL stating the rows of user_rating_rows; tables are views named after the tables.
SELECT u.userId, u.foreName, u.surName, u.email, r.movieId, r.rating, r.timestamp
FROM users u JOIN ratings r ON u.userId = r.userId
