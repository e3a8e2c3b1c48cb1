-- The hourly revenue report as text: one line per hour holding the revenue in decimal.
SELECT CAST(hour(ts) AS INTEGER) AS hour, CAST(sum(amount) AS BIGINT)::VARCHAR AS line
FROM card_trades
WHERE ts IS NOT NULL AND hour(ts) BETWEEN 1 AND 22 AND zone_id > 0 AND amount IS NOT NULL
GROUP BY 1
