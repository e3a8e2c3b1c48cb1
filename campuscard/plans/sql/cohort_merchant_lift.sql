-- Each cohort's share of a merchant's purchases over its share of all purchases.
WITH dim AS (
  SELECT account_id, max(degree || gender) AS cohort FROM student_accounts GROUP BY account_id
), counted AS (
  SELECT d.cohort, t.merchant_id FROM card_trades t JOIN dim d ON t.account_id = d.account_id
  WHERE d.cohort IN ('本科男','本科女','硕士男','硕士女','博士男','博士女')
    AND t.merchant_id IN (SELECT merchant_id FROM shop_merchants)
), shares AS (
  SELECT cohort, merchant_id, count(*) AS n_trades,
         count(*) / (SELECT count(*) FROM counted m WHERE m.merchant_id = c.merchant_id) AS merchant_share,
         (SELECT count(*) FROM counted o WHERE o.cohort = c.cohort) / (SELECT count(*) FROM counted) AS overall_share
  FROM counted c GROUP BY cohort, merchant_id
)
SELECT *, merchant_share / overall_share AS lift FROM shares
