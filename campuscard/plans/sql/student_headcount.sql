-- Account rows per (degree, gender) label as stored.
SELECT degree, gender, count(*) AS n_students
FROM student_accounts
GROUP BY degree, gender
