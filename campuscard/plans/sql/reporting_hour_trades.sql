-- Purchases of hours 1..22 with the timestamp replaced by its hour.
SELECT CAST(hour(ts) AS INTEGER) AS hour, account_id, merchant_id, zone_id, amount, batch
FROM card_trades
WHERE ts IS NOT NULL AND hour(ts) BETWEEN 1 AND 22
