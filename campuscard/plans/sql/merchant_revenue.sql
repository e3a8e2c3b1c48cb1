-- Revenue per listed merchant over all hours and batches; 0 when idle.
WITH names AS (
  SELECT merchant_id, max(regexp_replace(merchant_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS merchant_name FROM shop_merchants GROUP BY merchant_id
), totals AS (
  SELECT merchant_id, sum(amount) AS revenue FROM card_trades GROUP BY merchant_id
)
SELECT n.merchant_id, n.merchant_name, CAST(coalesce(t.revenue, 0) AS BIGINT) AS revenue
FROM names n LEFT JOIN totals t ON n.merchant_id = t.merchant_id
