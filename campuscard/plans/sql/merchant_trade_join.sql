-- Every purchase with its merchant's name, plus merchants without purchases.
WITH names AS (
  SELECT merchant_id, max(regexp_replace(merchant_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS merchant_name FROM shop_merchants GROUP BY merchant_id
)
SELECT coalesce(t.merchant_id, n.merchant_id) AS merchant_id, n.merchant_name,
       CASE WHEN t.merchant_id IS NULL THEN 'merchant_only' WHEN n.merchant_id IS NULL THEN 'trade_only'
            ELSE 'both' END AS side,
       t.account_id, t.zone_id, t.ts, t.amount, t.batch
FROM card_trades t FULL OUTER JOIN names n ON t.merchant_id = n.merchant_id
