-- Runs of a card's purchases in which each comes less than 30 minutes after the one before.
WITH marked AS (
  SELECT *, CASE WHEN ts < lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM card_trades WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY account_id ORDER BY ts)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY account_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS trip FROM marked
)
SELECT account_id, min(ts) AS started, max(ts) AS ended, count(*) AS n_purchases,
       count(DISTINCT merchant_id) AS n_merchants, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
FROM numbered GROUP BY account_id, trip
