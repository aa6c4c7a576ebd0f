-- One row per line of each corpus file, as a text reader yields them.
WITH parts AS (
  SELECT path, regexp_split_to_array(body, '\r\n|\r|\n') AS a FROM corpus_files
), lines AS (
  SELECT path, CASE WHEN a[-1] = '' THEN a[1:len(a) - 1] ELSE a END AS a FROM parts
)
SELECT path, CAST(i AS BIGINT) AS line_no, a[i] AS value FROM lines, range(1, len(a) + 1) r(i)
