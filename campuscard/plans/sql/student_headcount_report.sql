-- Valid account-file lines per (degree, gender) label as written.
WITH a_c AS (
  SELECT path, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS clean
  FROM landing_lines WHERE path LIKE 'account/%'
), a AS (
  SELECT *, string_split(regexp_replace(clean, '\t+$', ''), chr(9)) AS fields
  FROM a_c WHERE clean <> ''
)
SELECT fields[6] AS degree, fields[3] AS gender, count(*) AS n_students
FROM a WHERE len(fields) = 6 AND regexp_full_match(fields[1], '[0-9]{6}')
GROUP BY 1, 2
