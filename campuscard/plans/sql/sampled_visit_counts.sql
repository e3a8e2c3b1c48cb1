-- Visit counts of the quota-sampled students.
WITH sample AS (
  SELECT account_id FROM (
    SELECT account_id, degree || gender AS cohort,
           row_number() OVER (PARTITION BY degree || gender ORDER BY src_order) AS rn
    FROM student_accounts WHERE degree || gender IN ('本科男','本科女','硕士男','硕士女','博士男','博士女')) s
  WHERE rn <= CASE cohort WHEN '本科男' THEN 200 WHEN '本科女' THEN 100 WHEN '硕士男' THEN 100
                          WHEN '硕士女' THEN 50 WHEN '博士男' THEN 50 WHEN '博士女' THEN 25 END
)
SELECT account_id, merchant_id, count(*) AS visits
FROM card_trades
WHERE account_id IN (SELECT account_id FROM sample)
GROUP BY 1, 2
