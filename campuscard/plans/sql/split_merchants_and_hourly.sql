-- Merchant and hour-split lines told apart by the last field's length.
WITH x_c AS (
  SELECT path, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS clean
  FROM landing_lines WHERE path = 'merchant.txt' OR path LIKE 'gettxtbyhour/%'
), x AS (
  SELECT *, string_split(regexp_replace(clean, '\t+$', ''), chr(9)) AS fields
  FROM x_c WHERE clean <> ''
)
SELECT path, line_no, CASE WHEN length(fields[len(fields)]) = 10 THEN 'merchant' ELSE 'trade' END AS kind,
       CASE WHEN length(fields[len(fields)]) = 10 THEN NULL ELSE fields[2] END AS account_id
FROM x
