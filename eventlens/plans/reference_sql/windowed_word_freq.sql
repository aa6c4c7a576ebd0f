-- Word totals above five over English statuses in 29,499 ms windows from 1556605800659,
-- counting only the windows before the first window without a qualifying status.
WITH objs AS (
  SELECT source, line, json_keys(line) AS keys
  FROM post_feed
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), recs AS (
  SELECT source, line AS raw,
         CASE WHEN list_contains(keys, 'created_at') THEN 'status' ELSE 'delete' END AS kind,
         CASE WHEN list_contains(keys, 'created_at') THEN '$.id' ELSE '$.delete.status.id' END AS id_path,
         CASE WHEN list_contains(keys, 'created_at') THEN '$.user.id' ELSE '$.delete.status.user_id' END AS user_path,
         CASE WHEN list_contains(keys, 'created_at') THEN '$.timestamp_ms' ELSE '$.delete.timestamp_ms' END AS t_path
  FROM objs
  WHERE list_contains(keys, 'created_at') OR list_contains(keys, 'delete')
), feed AS (
  SELECT source, kind, raw,
         CASE WHEN json_type(raw, id_path) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(raw, id_path) AS BIGINT) END AS id,
         CASE WHEN json_type(raw, user_path) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(raw, user_path) AS BIGINT) END AS user_id,
         CASE WHEN json_type(raw, t_path) = 'VARCHAR' AND regexp_full_match(json_extract_string(raw, t_path), '[0-9]+')
              THEN TRY_CAST(json_extract_string(raw, t_path) AS BIGINT) END AS t,
         CASE WHEN kind = 'status' AND json_type(raw, '$.lang') = 'VARCHAR' THEN json_extract_string(raw, '$.lang') END AS lang,
         CASE WHEN kind = 'status' AND json_type(raw, '$.text') = 'VARCHAR' THEN json_extract_string(raw, '$.text') END AS text
  FROM recs
), en AS (
  SELECT t, text FROM feed WHERE kind = 'status' AND lang = 'en' AND t IS NOT NULL
), w AS (
  SELECT k, 1556605800659 + k * 29499 AS s
  FROM range(0, (SELECT coalesce(max(t) - 1556605800659, 0) // 29499 + 2 FROM en)) r(k)
), hit AS (
  SELECT k, text FROM en JOIN w ON t >= s AND t < s + 29499
), words AS (
  SELECT unnest(CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END) AS word FROM hit
  WHERE text IS NOT NULL AND k < (SELECT min(k) FROM w WHERE k NOT IN (SELECT k FROM hit))
)
SELECT word, CAST(count(*) AS BIGINT) AS n FROM words GROUP BY word HAVING count(*) > 5
