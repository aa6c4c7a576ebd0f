-- Ten-second windows from the origin up to the first window without a pair.
WITH parsed AS (
  SELECT source, TRY_CAST(regexp_extract(line, '^([0-9]+)-([0-9]+)$', 1) AS BIGINT) AS value,
         TRY_CAST(regexp_extract(line, '^([0-9]+)-([0-9]+)$', 2) AS BIGINT) AS ts
  FROM pair_lines WHERE regexp_full_match(line, '[0-9]+-[0-9]+')
), p AS (
  SELECT * FROM parsed WHERE value IS NOT NULL AND ts IS NOT NULL
), w AS (
  SELECT k AS window_id, 1556605800000 + k * 10000 AS s
  FROM range(0, (SELECT coalesce(max(ts) - 1556605800000, 0) // 10000 + 2 FROM p)) r(k)
), c AS (
  SELECT window_id, s, count(*) AS n, sum(value) AS total FROM w JOIN p ON ts >= s AND ts < s + 10000 GROUP BY window_id, s
)
SELECT window_id, s AS window_start, CAST(n AS BIGINT) AS n, CAST(total AS BIGINT) AS total FROM c
WHERE window_id < (SELECT min(window_id) FROM w WHERE window_id NOT IN (SELECT window_id FROM c))
