-- Purchases and spend per recognised cohort and listed merchant, all hours.
WITH dim AS (
  SELECT account_id, max(degree || gender) AS cohort FROM student_accounts GROUP BY account_id
)
SELECT d.cohort, t.merchant_id, count(*) AS n_trades, CAST(coalesce(sum(t.amount), 0) AS BIGINT) AS amount
FROM card_trades t JOIN dim d ON t.account_id = d.account_id
WHERE d.cohort IN ('本科男','本科女','硕士男','硕士女','博士男','博士女') AND t.merchant_id IN (SELECT merchant_id FROM shop_merchants)
GROUP BY 1, 2
