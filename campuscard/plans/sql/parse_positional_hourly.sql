-- Hour-split lines cut at offsets that move with the widths of hour and zone.
WITH c AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS clean
  FROM landing_lines WHERE path LIKE 'gettxtbyhour/%'
), p AS (
  SELECT *, regexp_replace(substr(clean, 1, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS hour_txt FROM c WHERE clean <> ''
), q AS (
  SELECT *, CASE WHEN (regexp_full_match(hour_txt, '[+-]?[0-9]+') AND try_cast(hour_txt AS INTEGER) IS NOT NULL) THEN CAST(hour_txt AS INTEGER) END AS hour FROM p
), r AS (
  SELECT *, CASE WHEN hour >= 10 THEN 1 ELSE 0 END AS d FROM q
), s AS (
  SELECT *, regexp_replace(substr(clean, 3 + d, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS account_id, regexp_replace(substr(clean, 10 + d, 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS merchant_id,
         regexp_replace(substr(clean, 18 + d, 3), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS zone_txt FROM r
), u AS (
  SELECT *, CASE WHEN (regexp_full_match(zone_txt, '[+-]?[0-9]+') AND try_cast(zone_txt AS INTEGER) IS NOT NULL) THEN CAST(zone_txt AS INTEGER) END AS zone_id FROM s
), v AS (
  SELECT *, regexp_replace(substr(clean, CASE WHEN zone_id < 100 THEN 21 + d ELSE 22 + d END), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS amount_txt FROM u
)
SELECT path, line_no, hour, account_id, merchant_id, zone_id, CAST(amount_txt AS BIGINT) AS amount
FROM v WHERE hour BETWEEN 0 AND 23 AND zone_id IS NOT NULL AND (regexp_full_match(amount_txt, '[+-]?[0-9]+') AND try_cast(amount_txt AS BIGINT) IS NOT NULL)
