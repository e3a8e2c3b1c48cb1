-- Owed per listed merchant and export batch: distinct purchases, refunds taken off, with a running balance.
WITH names AS (
  SELECT merchant_id, max(regexp_replace(merchant_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS merchant_name
  FROM shop_merchants GROUP BY merchant_id
), purchases AS (
  SELECT DISTINCT account_id, merchant_id, zone_id, ts, amount, batch FROM card_trades
), sums AS (
  SELECT n.merchant_id, n.merchant_name, b.batch, count(p.amount) AS n_purchases,
         CAST(coalesce(sum(greatest(p.amount, 0)), 0) AS BIGINT) AS gross,
         CAST(coalesce(sum(greatest(-p.amount, 0)), 0) AS BIGINT) AS refunds
  FROM names n CROSS JOIN (SELECT DISTINCT batch FROM card_trades) b
  LEFT JOIN purchases p ON p.merchant_id = n.merchant_id AND p.batch = b.batch AND p.amount IS NOT NULL
  GROUP BY ALL
)
SELECT batch, merchant_id, merchant_name, n_purchases, gross, refunds, gross - refunds AS net,
       CAST(sum(gross - refunds) OVER (PARTITION BY merchant_id ORDER BY batch) AS BIGINT) AS balance
FROM sums
