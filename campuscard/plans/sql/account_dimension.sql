-- One row per card: largest cohort label, registrations, first file position.
SELECT account_id, max(degree || gender) AS cohort, count(*) AS n_registrations,
       min(src_order) AS first_src_order
FROM student_accounts
GROUP BY account_id
