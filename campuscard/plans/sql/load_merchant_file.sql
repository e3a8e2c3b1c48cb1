-- Valid merchant-file lines as typed rows; trailing fields kept as a list.
WITH m_c AS (
  SELECT path, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS clean
  FROM landing_lines WHERE path = 'merchant.txt'
), m AS (
  SELECT *, string_split(regexp_replace(clean, '\t+$', ''), chr(9)) AS fields
  FROM m_c WHERE clean <> ''
), mrows AS (
  SELECT * FROM (SELECT line_no, list_transform(fields, lambda x, i: CASE WHEN i <= 4 THEN regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE x END) AS mf FROM m) x WHERE len(mf) >= 4 AND (regexp_full_match(mf[1], '[+-]?[0-9]+') AND try_cast(mf[1] AS INTEGER) IS NOT NULL) AND regexp_full_match(mf[3], '[0-9]{7}')
)
SELECT line_no, CAST(mf[1] AS INTEGER) AS zone_id, mf[2] AS zone_name, mf[3] AS merchant_id, mf[4] AS merchant_name,
       mf[5:] AS extra
FROM mrows
