-- Statuses that a deletion notice withdrew, with the time from posting to deletion.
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
), posted AS (
  SELECT id, arg_min(user_id, (t, user_id IS NOT NULL, user_id)) AS user_id, min(t) AS created_ms
  FROM feed WHERE kind = 'status' AND id IS NOT NULL AND t IS NOT NULL GROUP BY id
), deleted AS (
  SELECT id, min(t) AS deleted_ms FROM feed WHERE kind = 'delete' AND id IS NOT NULL AND t IS NOT NULL GROUP BY id
)
SELECT p.id, p.user_id, p.created_ms, d.deleted_ms, d.deleted_ms - p.created_ms AS lag_ms
FROM posted p JOIN deleted d ON p.id = d.id
