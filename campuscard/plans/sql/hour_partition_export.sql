-- Every purchase with a time, tagged with its batch and hour of day.
SELECT batch, CAST(hour(ts) AS INTEGER) AS hour, account_id, merchant_id, zone_id, amount
FROM card_trades
WHERE ts IS NOT NULL
