-- Per reporting hour: one profile row per account row plus that hour's purchases.
SELECT CAST(h AS INTEGER) AS hour, account_id, 'account' AS kind, degree || gender AS cohort,
       CAST(NULL AS BIGINT) AS amount, CAST(NULL AS INTEGER) AS zone_id
FROM student_accounts, range(1, 23) AS hs(h)
UNION ALL
SELECT CAST(hour(ts) AS INTEGER), account_id, 'trade', CAST(NULL AS VARCHAR), amount, zone_id
FROM card_trades
WHERE ts IS NOT NULL AND hour(ts) BETWEEN 1 AND 22
