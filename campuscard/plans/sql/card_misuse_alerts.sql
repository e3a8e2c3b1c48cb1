-- Bursts of at least five purchases on a card, each less than ten minutes after the one before.
WITH purchases AS (
  SELECT DISTINCT account_id, merchant_id, ts FROM card_trades WHERE ts IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN ts < lag(ts) OVER w + INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS starts
  FROM purchases WINDOW w AS (PARTITION BY account_id ORDER BY ts, merchant_id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY account_id ORDER BY ts, merchant_id ROWS UNBOUNDED PRECEDING) AS burst FROM marked
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, burst ORDER BY ts, merchant_id) AS place FROM numbered
)
SELECT account_id, min(ts) AS started, max(ts) FILTER (WHERE place = 5) AS alerted, max(ts) AS ended,
       count(*) AS n_purchases, count(DISTINCT merchant_id) AS n_merchants
FROM placed GROUP BY account_id, burst HAVING count(*) >= 5
