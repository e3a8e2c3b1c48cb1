-- Purchases and spend per hour and cohort from the raw account and hour-split files.
WITH a_c AS (
  SELECT path, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS clean
  FROM landing_lines WHERE path LIKE 'account/%'
), a AS (
  SELECT *, string_split(regexp_replace(clean, '\t+$', ''), chr(9)) AS fields
  FROM a_c WHERE clean <> ''
), h_c AS (
  SELECT path, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS clean
  FROM landing_lines WHERE regexp_full_match(path, 'gettxtbyhour/[0-9]+/[0-9]+-m-[0-9]+') AND CAST(regexp_extract(path, '^gettxtbyhour/([0-9]+)/', 1) AS INTEGER) BETWEEN 1 AND 7 AND CAST(regexp_extract(path, '^gettxtbyhour/[0-9]+/([0-9]+)-m-', 1) AS INTEGER) BETWEEN 1 AND 22
), h AS (
  SELECT *, string_split(regexp_replace(clean, '\t+$', ''), chr(9)) AS fields
  FROM h_c WHERE clean <> ''
), hv AS (SELECT * FROM h WHERE (CASE WHEN len(fields) <> 5 THEN 'fields'
            WHEN NOT ((regexp_full_match(fields[1], '[+-]?[0-9]+') AND try_cast(fields[1] AS INTEGER) IS NOT NULL) AND try_cast(fields[1] AS INTEGER) BETWEEN 0 AND 23) THEN 'hour'
            WHEN NOT regexp_full_match(fields[2], '[0-9]{6}') THEN 'account_id'
            WHEN NOT regexp_full_match(fields[3], '[0-9]{7}') THEN 'merchant_id'
            WHEN NOT ((regexp_full_match(fields[4], '[+-]?[0-9]+') AND try_cast(fields[4] AS INTEGER) IS NOT NULL) AND length(fields[4]) BETWEEN 2 AND 3) THEN 'zone_id'
            WHEN NOT (regexp_full_match(fields[5], '[+-]?[0-9]+') AND try_cast(fields[5] AS BIGINT) IS NOT NULL) THEN 'amount' END) IS NULL),
dim AS (
  SELECT fields[1] AS account_id, max(fields[6] || fields[3]) AS cohort FROM a WHERE len(fields) = 6 AND regexp_full_match(fields[1], '[0-9]{6}') GROUP BY 1
), counted AS (
  SELECT CAST(hv.fields[1] AS INTEGER) AS hour, d.cohort, CAST(hv.fields[5] AS BIGINT) AS amount
  FROM hv JOIN dim d ON hv.fields[2] = d.account_id WHERE d.cohort IN ('本科男','本科女','硕士男','硕士女','博士男','博士女')
), grid AS (
  SELECT CAST(x AS INTEGER) AS hour, c AS cohort
  FROM range(1, 23) AS hs(x), (VALUES ('本科男'), ('本科女'), ('硕士男'), ('硕士女'), ('博士男'), ('博士女')) AS cs(c)
)
SELECT g.hour, g.cohort, count(c.cohort) AS n_trades, CAST(coalesce(sum(c.amount), 0) AS BIGINT) AS amount
FROM grid g LEFT JOIN counted c ON g.hour = c.hour AND g.cohort = c.cohort
GROUP BY 1, 2
