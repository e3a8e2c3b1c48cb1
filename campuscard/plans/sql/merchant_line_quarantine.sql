-- Merchant-file lines that fail validation (or lack a 10-character last field).
WITH m_c AS (
  SELECT path, line_no, line, regexp_replace(line, '\r$', '') AS clean
  FROM landing_lines WHERE path = 'merchant.txt'
), m AS (
  SELECT *, string_split(regexp_replace(clean, '\t+$', ''), chr(9)) AS fields
  FROM m_c WHERE clean <> ''
), x AS (SELECT *, list_transform(fields, lambda x, i: CASE WHEN i <= 4 THEN regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE x END) AS mf FROM m)
SELECT path, line_no, line, reason FROM (
  SELECT *, CASE WHEN len(mf) < 4 THEN 'fields' WHEN NOT (regexp_full_match(mf[1], '[+-]?[0-9]+') AND try_cast(mf[1] AS INTEGER) IS NOT NULL) THEN 'zone_id'
                 WHEN NOT regexp_full_match(mf[3], '[0-9]{7}') THEN 'merchant_id' WHEN length(mf[len(mf)]) <> 10 THEN 'date' END AS reason
  FROM x) y
WHERE reason IS NOT NULL
