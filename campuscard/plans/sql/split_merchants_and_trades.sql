-- Merchant and trade lines of the trade folder told apart by the first field's length.
WITH x_c AS (
  SELECT path, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS clean
  FROM landing_lines WHERE path LIKE 'tradejia/%'
), x AS (
  SELECT *, string_split(regexp_replace(clean, '\t+$', ''), chr(9)) AS fields
  FROM x_c WHERE clean <> ''
)
SELECT path, line_no, CASE WHEN length(fields[1]) <= 3 THEN 'merchant' ELSE 'trade' END AS kind,
       CASE WHEN length(fields[1]) <= 3 THEN NULL ELSE fields[1] END AS account_id
FROM x
