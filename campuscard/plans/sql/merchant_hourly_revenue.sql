-- Revenue per listed merchant and reporting hour, every merchant in every hour.
WITH names AS (
  SELECT merchant_id, max(regexp_replace(merchant_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS merchant_name FROM shop_merchants GROUP BY merchant_id
), totals AS (
  SELECT merchant_id, CAST(hour(ts) AS INTEGER) AS hour, sum(amount) AS revenue
  FROM card_trades WHERE ts IS NOT NULL AND hour(ts) BETWEEN 1 AND 22 GROUP BY 1, 2
)
SELECT CAST(h AS INTEGER) AS hour, n.merchant_id, n.merchant_name, CAST(coalesce(t.revenue, 0) AS BIGINT) AS revenue
FROM names n CROSS JOIN range(1, 23) AS hs(h)
LEFT JOIN totals t ON n.merchant_id = t.merchant_id AND t.hour = h
