-- Valid lines of the hour-split files of batches 1..7 and hours 1..22.
WITH h_c AS (
  SELECT path, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS clean
  FROM landing_lines WHERE regexp_full_match(path, 'gettxtbyhour/[0-9]+/[0-9]+-m-[0-9]+') AND CAST(regexp_extract(path, '^gettxtbyhour/([0-9]+)/', 1) AS INTEGER) BETWEEN 1 AND 7 AND CAST(regexp_extract(path, '^gettxtbyhour/[0-9]+/([0-9]+)-m-', 1) AS INTEGER) BETWEEN 1 AND 22
), h AS (
  SELECT *, string_split(regexp_replace(clean, '\t+$', ''), chr(9)) AS fields
  FROM h_c WHERE clean <> ''
)
SELECT CAST(regexp_extract(path, '^gettxtbyhour/([0-9]+)/', 1) AS INTEGER) AS batch,
       CAST(fields[1] AS INTEGER) AS hour, fields[2] AS account_id, fields[3] AS merchant_id,
       CAST(fields[4] AS INTEGER) AS zone_id, CAST(fields[5] AS BIGINT) AS amount
FROM h WHERE (CASE WHEN len(fields) <> 5 THEN 'fields'
            WHEN NOT ((regexp_full_match(fields[1], '[+-]?[0-9]+') AND try_cast(fields[1] AS INTEGER) IS NOT NULL) AND try_cast(fields[1] AS INTEGER) BETWEEN 0 AND 23) THEN 'hour'
            WHEN NOT regexp_full_match(fields[2], '[0-9]{6}') THEN 'account_id'
            WHEN NOT regexp_full_match(fields[3], '[0-9]{7}') THEN 'merchant_id'
            WHEN NOT ((regexp_full_match(fields[4], '[+-]?[0-9]+') AND try_cast(fields[4] AS INTEGER) IS NOT NULL) AND length(fields[4]) BETWEEN 2 AND 3) THEN 'zone_id'
            WHEN NOT (regexp_full_match(fields[5], '[+-]?[0-9]+') AND try_cast(fields[5] AS BIGINT) IS NOT NULL) THEN 'amount' END) IS NULL
