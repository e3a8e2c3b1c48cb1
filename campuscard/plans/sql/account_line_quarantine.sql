-- Account-file lines that fail validation, with the first rule broken.
WITH a_c AS (
  SELECT path, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS clean
  FROM landing_lines WHERE path LIKE 'account/%'
), a AS (
  SELECT *, string_split(regexp_replace(clean, '\t+$', ''), chr(9)) AS fields
  FROM a_c WHERE clean <> ''
)
SELECT path, line_no, line, reason FROM (SELECT *, CASE WHEN len(fields) <> 6 THEN 'fields' WHEN NOT regexp_full_match(fields[1], '[0-9]{6}') THEN 'account_id' END AS reason FROM a) x WHERE reason IS NOT NULL
