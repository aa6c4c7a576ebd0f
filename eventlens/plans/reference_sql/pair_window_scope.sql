-- Every one-minute window starting in [1556605800000, 1556607600000), empty ones included.
WITH parsed AS (
  SELECT source, TRY_CAST(regexp_extract(line, '^([0-9]+)-([0-9]+)$', 1) AS BIGINT) AS value,
         TRY_CAST(regexp_extract(line, '^([0-9]+)-([0-9]+)$', 2) AS BIGINT) AS ts
  FROM pair_lines WHERE regexp_full_match(line, '[0-9]+-[0-9]+')
), p AS (
  SELECT * FROM parsed WHERE value IS NOT NULL AND ts IS NOT NULL
), w AS (
  SELECT k AS window_id, 1556605800000 + k * 60000 AS s FROM range(0, 30) r(k)
)
SELECT window_id, s AS window_start, CAST(count(p.ts) AS BIGINT) AS n, CAST(coalesce(sum(p.value), 0) AS BIGINT) AS total
FROM w LEFT JOIN p ON p.ts >= s AND p.ts < s + 60000
GROUP BY window_id, s
