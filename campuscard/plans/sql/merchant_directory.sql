-- Merchant rows numbered zone by zone, zones compared as text.
WITH rows AS (
  SELECT zone_id, regexp_replace(zone_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS zone_name, merchant_id, regexp_replace(merchant_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS merchant_name
  FROM shop_merchants
)
SELECT row_number() OVER (ORDER BY CAST(zone_id AS VARCHAR) NULLS FIRST, merchant_id NULLS FIRST,
                                   merchant_name NULLS FIRST, zone_name NULLS FIRST) AS position,
       zone_id, zone_name, merchant_id, merchant_name
FROM rows
