-- Revenue per listed merchant and hour from the raw merchant file and hour-split files.
WITH m_c AS (
  SELECT path, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS clean
  FROM landing_lines WHERE path = 'merchant.txt'
), m AS (
  SELECT *, string_split(regexp_replace(clean, '\t+$', ''), chr(9)) AS fields
  FROM m_c WHERE clean <> ''
), mrows AS (
  SELECT * FROM (SELECT line_no, list_transform(fields, lambda x, i: CASE WHEN i <= 4 THEN regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE x END) AS mf FROM m) x WHERE len(mf) >= 4 AND (regexp_full_match(mf[1], '[+-]?[0-9]+') AND try_cast(mf[1] AS INTEGER) IS NOT NULL) AND regexp_full_match(mf[3], '[0-9]{7}')
), h_c AS (
  SELECT path, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS clean
  FROM landing_lines WHERE regexp_full_match(path, 'gettxtbyhour/[0-9]+/[0-9]+-m-[0-9]+') AND CAST(regexp_extract(path, '^gettxtbyhour/([0-9]+)/', 1) AS INTEGER) BETWEEN 1 AND 7 AND CAST(regexp_extract(path, '^gettxtbyhour/[0-9]+/([0-9]+)-m-', 1) AS INTEGER) BETWEEN 1 AND 22
), h AS (
  SELECT *, string_split(regexp_replace(clean, '\t+$', ''), chr(9)) AS fields
  FROM h_c WHERE clean <> ''
), hv AS (SELECT * FROM h WHERE (CASE WHEN len(fields) <> 5 THEN 'fields'
            WHEN NOT ((regexp_full_match(fields[1], '[+-]?[0-9]+') AND try_cast(fields[1] AS INTEGER) IS NOT NULL) AND try_cast(fields[1] AS INTEGER) BETWEEN 0 AND 23) THEN 'hour'
            WHEN NOT regexp_full_match(fields[2], '[0-9]{6}') THEN 'account_id'
            WHEN NOT regexp_full_match(fields[3], '[0-9]{7}') THEN 'merchant_id'
            WHEN NOT ((regexp_full_match(fields[4], '[+-]?[0-9]+') AND try_cast(fields[4] AS INTEGER) IS NOT NULL) AND length(fields[4]) BETWEEN 2 AND 3) THEN 'zone_id'
            WHEN NOT (regexp_full_match(fields[5], '[+-]?[0-9]+') AND try_cast(fields[5] AS BIGINT) IS NOT NULL) THEN 'amount' END) IS NULL),
names AS (SELECT mf[3] AS merchant_id, max(mf[4]) AS merchant_name FROM mrows GROUP BY 1),
totals AS (
  SELECT fields[3] AS merchant_id, CAST(fields[1] AS INTEGER) AS hour, sum(CAST(fields[5] AS BIGINT)) AS revenue
  FROM hv GROUP BY 1, 2
)
SELECT CAST(x AS INTEGER) AS hour, n.merchant_id, n.merchant_name, CAST(coalesce(t.revenue, 0) AS BIGINT) AS revenue
FROM names n CROSS JOIN range(1, 23) AS hs(x)
LEFT JOIN totals t ON t.merchant_id = n.merchant_id AND t.hour = x
