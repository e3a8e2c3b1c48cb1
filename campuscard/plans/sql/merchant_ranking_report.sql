-- Merchants of the mixed trade folder ranked by revenue, ties by id.
WITH t_c AS (
  SELECT path, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS clean
  FROM landing_lines WHERE path LIKE 'tradejia/%'
), t AS (
  SELECT *, string_split(regexp_replace(clean, '\t+$', ''), chr(9)) AS fields
  FROM t_c WHERE clean <> ''
), kinds AS (
  SELECT *, length(fields[1]) <= 3 AS is_merchant, list_transform(fields, lambda x, i: CASE WHEN i <= 4 THEN regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE x END) AS mf FROM t
), names AS (
  SELECT mf[3] AS merchant_id, max(mf[4]) AS merchant_name FROM kinds WHERE is_merchant AND len(mf) >= 4 AND (regexp_full_match(mf[1], '[+-]?[0-9]+') AND try_cast(mf[1] AS INTEGER) IS NOT NULL) AND regexp_full_match(mf[3], '[0-9]{7}') GROUP BY 1
), totals AS (
  SELECT fields[2] AS merchant_id, sum(CAST(fields[5] AS BIGINT)) AS revenue
  FROM kinds WHERE NOT is_merchant AND (CASE WHEN len(fields) <> 5 THEN 'fields'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{6}') THEN 'account_id'
            WHEN NOT regexp_full_match(fields[2], '[0-9]{7}') THEN 'merchant_id'
            WHEN NOT (regexp_full_match(fields[3], '[+-]?[0-9]+') AND try_cast(fields[3] AS INTEGER) IS NOT NULL) THEN 'zone_id'
            WHEN NOT (regexp_full_match(fields[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(fields[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'ts'
            WHEN NOT (regexp_full_match(fields[5], '[+-]?[0-9]+') AND try_cast(fields[5] AS BIGINT) IS NOT NULL) THEN 'amount' END) IS NULL GROUP BY 1
), rev AS (
  SELECT n.merchant_id, n.merchant_name, CAST(coalesce(t.revenue, 0) AS BIGINT) AS revenue
  FROM names n LEFT JOIN totals t ON n.merchant_id = t.merchant_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, merchant_id) AS INTEGER) AS rank, merchant_id, merchant_name, revenue
FROM rev
