-- First rows of each recognised cohort in file order, up to its quota.
WITH labelled AS (
  SELECT *, degree || gender AS cohort FROM student_accounts
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY src_order) AS rn
  FROM labelled WHERE cohort IN ('本科男','本科女','硕士男','硕士女','博士男','博士女')
)
SELECT src_order, account_id, attr1, gender, attr3, attr4, degree, cohort
FROM numbered
WHERE rn <= CASE cohort WHEN '本科男' THEN 200 WHEN '本科女' THEN 100 WHEN '硕士男' THEN 100
                        WHEN '硕士女' THEN 50 WHEN '博士男' THEN 50 WHEN '博士女' THEN 25 END
