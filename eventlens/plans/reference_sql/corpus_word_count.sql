-- Occurrences of every single-space token over all lines of all corpus files.
WITH parts AS (
  SELECT regexp_split_to_array(body, '\r\n|\r|\n') AS a FROM corpus_files
), lines AS (
  SELECT unnest(CASE WHEN a[-1] = '' THEN a[1:len(a) - 1] ELSE a END) AS text FROM parts
), words AS (
  SELECT unnest(CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END) AS word FROM lines
)
SELECT word, CAST(count(*) AS BIGINT) AS n FROM words GROUP BY word
