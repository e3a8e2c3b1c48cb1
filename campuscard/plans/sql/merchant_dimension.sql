-- One row per merchant id: largest trimmed name, largest zone, row count.
SELECT merchant_id,
       max(regexp_replace(merchant_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS merchant_name,
       max(zone_id) AS zone_id, count(*) AS n_rows
FROM shop_merchants
GROUP BY merchant_id
