-- Pair counts and sums under four time predicates.
WITH parsed AS (
  SELECT source, TRY_CAST(regexp_extract(line, '^([0-9]+)-([0-9]+)$', 1) AS BIGINT) AS value,
         TRY_CAST(regexp_extract(line, '^([0-9]+)-([0-9]+)$', 2) AS BIGINT) AS ts
  FROM pair_lines WHERE regexp_full_match(line, '[0-9]+-[0-9]+')
), p AS (
  SELECT * FROM parsed WHERE value IS NOT NULL AND ts IS NOT NULL
)
SELECT '[a,b]' AS variant, CAST(count(*) FILTER (WHERE ts BETWEEN 1556609400000 AND 1556613000000) AS BIGINT) AS n,
       CAST(coalesce(sum(value) FILTER (WHERE ts BETWEEN 1556609400000 AND 1556613000000), 0) AS BIGINT) AS total FROM p
UNION ALL
SELECT '(a,b]', CAST(count(*) FILTER (WHERE ts > 1556609400000 AND ts <= 1556613000000) AS BIGINT),
       CAST(coalesce(sum(value) FILTER (WHERE ts > 1556609400000 AND ts <= 1556613000000), 0) AS BIGINT) FROM p
UNION ALL
SELECT '<=b', CAST(count(*) FILTER (WHERE ts <= 1556613000000) AS BIGINT),
       CAST(coalesce(sum(value) FILTER (WHERE ts <= 1556613000000), 0) AS BIGINT) FROM p
UNION ALL
SELECT '>=a', CAST(count(*) FILTER (WHERE ts >= 1556609400000) AS BIGINT),
       CAST(coalesce(sum(value) FILTER (WHERE ts >= 1556609400000), 0) AS BIGINT) FROM p
