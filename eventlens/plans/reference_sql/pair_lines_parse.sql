-- Lines that are exactly two 64-bit decimal numbers joined by one dash.
WITH parsed AS (
  SELECT source, TRY_CAST(regexp_extract(line, '^([0-9]+)-([0-9]+)$', 1) AS BIGINT) AS value,
         TRY_CAST(regexp_extract(line, '^([0-9]+)-([0-9]+)$', 2) AS BIGINT) AS ts
  FROM pair_lines WHERE regexp_full_match(line, '[0-9]+-[0-9]+')
), p AS (
  SELECT * FROM parsed WHERE value IS NOT NULL AND ts IS NOT NULL
)
SELECT source, value, ts FROM p
