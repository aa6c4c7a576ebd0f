-- Cells, distinct keys and key range of time-salted pair keys per region 0-9.
WITH parsed AS (
  SELECT source, TRY_CAST(regexp_extract(line, '^([0-9]+)-([0-9]+)$', 1) AS BIGINT) AS value,
         TRY_CAST(regexp_extract(line, '^([0-9]+)-([0-9]+)$', 2) AS BIGINT) AS ts
  FROM pair_lines WHERE regexp_full_match(line, '[0-9]+-[0-9]+')
), p AS (
  SELECT * FROM parsed WHERE value IS NOT NULL AND ts IS NOT NULL
), cells AS (
  SELECT chr(CAST(97 + ts % 10 AS INTEGER)) || lpad(CAST(ts AS VARCHAR), CAST(greatest(10, length(CAST(ts AS VARCHAR))) AS INTEGER), '0') AS row_key FROM p
), keyed AS (
  SELECT row_key, CAST(len(list_filter(['b0000000000', 'c0000000000', 'd0000000000', 'e0000000000', 'f0000000000',
                                         'g0000000000', 'h0000000000', 'i0000000000', 'j0000000000'],
                                        lambda x: x <= row_key)) AS INTEGER) AS region FROM cells
), r AS (SELECT CAST(k AS INTEGER) AS region FROM range(0, 10) t(k))
SELECT r.region, CAST(count(row_key) AS BIGINT) AS cells, CAST(count(DISTINCT row_key) AS BIGINT) AS distinct_keys,
       min(row_key) AS min_key, max(row_key) AS max_key
FROM r LEFT JOIN keyed USING (region) GROUP BY r.region
