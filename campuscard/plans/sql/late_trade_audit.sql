-- Per delivered batch: timed purchases, those delivered later or earlier than the 20-day window of their time, largest delay.
WITH t AS (
  SELECT batch, CAST(floor(date_diff('day', DATE '2014-09-01', CAST(ts AS DATE)) / 20) AS INTEGER) + 1 AS due
  FROM card_trades WHERE ts IS NOT NULL
)
SELECT batch, count(*) AS n_timed,
       count(*) FILTER (WHERE batch > due) AS n_late,
       count(*) FILTER (WHERE batch < due) AS n_early,
       CAST(coalesce(max(batch - due) FILTER (WHERE batch > due), 0) AS INTEGER) AS max_delay
FROM t GROUP BY batch
