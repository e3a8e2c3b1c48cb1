-- One row per distinct purchase row.
SELECT DISTINCT account_id, merchant_id, zone_id, ts, amount, batch FROM card_trades
