-- DuckDB SQL stating the rows of tag_frequencies; tables are views named after the tables.
SELECT tag, CAST(count(*) AS BIGINT) AS count FROM tags WHERE tag IS NOT NULL GROUP BY tag ORDER BY count DESC, tag
