-- Purchases, spend and distinct merchants per card and term week (week 1 starts 2014-09-01).
SELECT account_id,
       CAST(floor(date_diff('day', DATE '2014-09-01', CAST(ts AS DATE)) / 7) AS INTEGER) + 1 AS week,
       count(*) AS n_trades, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount,
       count(DISTINCT merchant_id) AS n_merchants
FROM card_trades
WHERE ts IS NOT NULL
GROUP BY 1, 2
