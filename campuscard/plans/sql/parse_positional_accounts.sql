-- Account lines cut at fixed character offsets.
WITH c AS (
  SELECT path, line_no, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS clean
  FROM landing_lines WHERE path LIKE 'account/%'
)
SELECT path, line_no, substr(clean, 1, 6) AS account_id, substr(clean, 17, 1) AS gender,
       regexp_replace(substr(clean, 29), '[\x00-\x20]+$', '') AS degree
FROM c WHERE clean <> '' AND length(clean) >= 29 AND regexp_full_match(substr(clean, 1, 6), '[0-9]{6}')
