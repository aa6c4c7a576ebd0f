-- Pair counts and sums per one-minute window taken every five minutes (range join).
WITH parsed AS (
  SELECT source, TRY_CAST(regexp_extract(line, '^([0-9]+)-([0-9]+)$', 1) AS BIGINT) AS value,
         TRY_CAST(regexp_extract(line, '^([0-9]+)-([0-9]+)$', 2) AS BIGINT) AS ts
  FROM pair_lines WHERE regexp_full_match(line, '[0-9]+-[0-9]+')
), p AS (
  SELECT * FROM parsed WHERE value IS NOT NULL AND ts IS NOT NULL
), w AS (
  SELECT k AS window_id, 1556605800000 + k * 300000 AS s
  FROM range(0, (SELECT coalesce(max(ts) - 1556605800000, 0) // 300000 + 2 FROM p)) r(k)
)
SELECT window_id, s AS window_start, CAST(count(*) AS BIGINT) AS n, CAST(sum(value) AS BIGINT) AS total
FROM w JOIN p ON ts >= s AND ts < s + 60000
GROUP BY window_id, s
