-- The first valid account lines of each cohort in file order, up to the quotas.
WITH a_c AS (
  SELECT path, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS clean
  FROM landing_lines WHERE path LIKE 'account/%'
), a AS (
  SELECT *, string_split(regexp_replace(clean, '\t+$', ''), chr(9)) AS fields
  FROM a_c WHERE clean <> ''
), sample AS (
  SELECT * FROM (
    SELECT path, line_no, fields[1] AS account_id, fields[3] AS gender, fields[6] AS degree,
           fields[6] || fields[3] AS cohort,
           row_number() OVER (PARTITION BY fields[6] || fields[3] ORDER BY path, line_no) AS rn
    FROM a WHERE len(fields) = 6 AND regexp_full_match(fields[1], '[0-9]{6}') AND fields[6] || fields[3] IN ('本科男','本科女','硕士男','硕士女','博士男','博士女')) s
  WHERE rn <= CASE cohort WHEN '本科男' THEN 200 WHEN '本科女' THEN 100 WHEN '硕士男' THEN 100 WHEN '硕士女' THEN 50 WHEN '博士男' THEN 50 WHEN '博士女' THEN 25 END
)
SELECT path, line_no, account_id, gender, degree, cohort FROM sample
