-- Each account row with its cohort (degree || gender, null if either is null)
-- and whether that cohort is one of the six recognised ones.
SELECT src_order, account_id, degree || gender AS cohort,
       coalesce(degree || gender IN ('本科男','本科女','硕士男','硕士女','博士男','博士女'), false) AS known
FROM student_accounts
