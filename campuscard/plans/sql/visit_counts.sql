-- Purchases per card and merchant over all hours.
SELECT account_id, merchant_id, count(*) AS visits FROM card_trades GROUP BY 1, 2
