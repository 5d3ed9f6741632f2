-- DuckDB SQL stating the rows of catalog_csv_typed; tables are views named after the tables.
WITH u AS (
  SELECT file, line_no, any_value(line) AS line FROM movie_lines GROUP BY file, line_no
), c AS (
  SELECT file, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM u
), p AS (
  SELECT file, line_no, regexp_full_match(text, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$') AS ok,
         NULLIF(CASE WHEN regexp_extract(text, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$', 1) LIKE '"%' THEN replace(substring(regexp_extract(text, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$', 1), 2, length(regexp_extract(text, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$', 1)) - 2), '""', '"') ELSE regexp_extract(text, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$', 1) END, '') AS id_text, NULLIF(CASE WHEN regexp_extract(text, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$', 2) LIKE '"%' THEN replace(substring(regexp_extract(text, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$', 2), 2, length(regexp_extract(text, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$', 2)) - 2), '""', '"') ELSE regexp_extract(text, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$', 2) END, '') AS title, NULLIF(CASE WHEN regexp_extract(text, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$', 3) LIKE '"%' THEN replace(substring(regexp_extract(text, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$', 3), 2, length(regexp_extract(text, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$', 3)) - 2), '""', '"') ELSE regexp_extract(text, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$', 3) END, '') AS genres
  FROM c WHERE line_no <> 1 AND text <> ''
), rec AS (
  SELECT file, line_no,
         CASE WHEN regexp_full_match(trim(id_text, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_text, ' ') AS BIGINT) END AS movieId,
         title, genres
  FROM p WHERE ok
)
SELECT file, line_no, movieId, title, genres FROM rec WHERE movieId IS NOT NULL
