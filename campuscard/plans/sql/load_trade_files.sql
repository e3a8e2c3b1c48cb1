-- Valid trade lines of tradejia/<batch>/<file> as typed purchases.
WITH t_c AS (
  SELECT path, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS clean
  FROM landing_lines WHERE regexp_full_match(path, 'tradejia/[0-9]+/[^/]+')
), t AS (
  SELECT *, string_split(regexp_replace(clean, '\t+$', ''), chr(9)) AS fields
  FROM t_c WHERE clean <> ''
)
SELECT fields[1] AS account_id, fields[2] AS merchant_id, CAST(fields[3] AS INTEGER) AS zone_id,
       CAST(strptime(fields[4], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts, CAST(fields[5] AS BIGINT) AS amount,
       CAST(regexp_extract(path, '^tradejia/([0-9]+)/', 1) AS INTEGER) AS batch
FROM t WHERE (CASE WHEN len(fields) <> 5 THEN 'fields'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{6}') THEN 'account_id'
            WHEN NOT regexp_full_match(fields[2], '[0-9]{7}') THEN 'merchant_id'
            WHEN NOT (regexp_full_match(fields[3], '[+-]?[0-9]+') AND try_cast(fields[3] AS INTEGER) IS NOT NULL) THEN 'zone_id'
            WHEN NOT (regexp_full_match(fields[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(fields[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'ts'
            WHEN NOT (regexp_full_match(fields[5], '[+-]?[0-9]+') AND try_cast(fields[5] AS BIGINT) IS NOT NULL) THEN 'amount' END) IS NULL
