-- Purchases and spend per known card and reporting hour, with the card's cohort.
WITH dim AS (
  SELECT account_id, max(degree || gender) AS cohort FROM student_accounts GROUP BY account_id
)
SELECT CAST(hour(t.ts) AS INTEGER) AS hour, t.account_id, d.cohort,
       count(*) AS n_trades, CAST(coalesce(sum(t.amount), 0) AS BIGINT) AS amount
FROM card_trades t JOIN dim d ON t.account_id = d.account_id
WHERE t.ts IS NOT NULL AND hour(t.ts) BETWEEN 1 AND 22
GROUP BY 1, 2, 3
