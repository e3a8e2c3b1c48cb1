-- Purchases and spend per reporting hour and recognised cohort, all 132 cells.
WITH dim AS (
  SELECT account_id, max(degree || gender) AS cohort FROM student_accounts GROUP BY account_id
), counted AS (
  SELECT CAST(hour(t.ts) AS INTEGER) AS hour, d.cohort, t.amount
  FROM card_trades t JOIN dim d ON t.account_id = d.account_id
  WHERE t.ts IS NOT NULL AND hour(t.ts) BETWEEN 1 AND 22 AND d.cohort IN ('本科男','本科女','硕士男','硕士女','博士男','博士女')
), grid AS (
  SELECT CAST(h AS INTEGER) AS hour, c AS cohort
  FROM range(1, 23) AS hs(h), (VALUES ('本科男'), ('本科女'), ('硕士男'), ('硕士女'), ('博士男'), ('博士女')) AS cs(c)
)
SELECT g.hour, g.cohort, count(c.cohort) AS n_trades, CAST(coalesce(sum(c.amount), 0) AS BIGINT) AS amount
FROM grid g LEFT JOIN counted c ON g.hour = c.hour AND g.cohort = c.cohort
GROUP BY g.hour, g.cohort
