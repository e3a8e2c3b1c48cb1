-- Valid account-file lines as typed rows with their file position.
WITH a_c AS (
  SELECT path, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS clean
  FROM landing_lines WHERE path LIKE 'account/%'
), a AS (
  SELECT *, string_split(regexp_replace(clean, '\t+$', ''), chr(9)) AS fields
  FROM a_c WHERE clean <> ''
)
SELECT fields[1] AS account_id, fields[2] AS attr1, fields[3] AS gender, fields[4] AS attr3, fields[5] AS attr4,
       fields[6] AS degree, path AS src_path, line_no AS src_line
FROM a WHERE len(fields) = 6 AND regexp_full_match(fields[1], '[0-9]{6}')
