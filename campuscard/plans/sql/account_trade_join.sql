-- Every purchase with its card's cohort, plus accounts without purchases.
WITH dim AS (
  SELECT account_id, max(degree || gender) AS cohort FROM student_accounts GROUP BY account_id
)
SELECT coalesce(t.account_id, d.account_id) AS account_id, d.cohort,
       CASE WHEN t.account_id IS NULL THEN 'account_only' WHEN d.account_id IS NULL THEN 'trade_only'
            ELSE 'both' END AS side,
       t.merchant_id, t.zone_id, t.ts, t.amount, t.batch
FROM card_trades t FULL OUTER JOIN dim d ON t.account_id = d.account_id
