-- Each recognised cohort's purchases and spend per hour and positive zone, with its share of the zone-hour spend.
WITH dim AS (
  SELECT account_id, max(degree || gender) AS cohort FROM student_accounts GROUP BY account_id
), per_cohort AS (
  SELECT CAST(hour(t.ts) AS INTEGER) AS hour, t.zone_id, d.cohort, count(*) AS n_trades,
         CAST(coalesce(sum(t.amount), 0) AS BIGINT) AS amount
  FROM card_trades t JOIN dim d ON t.account_id = d.account_id
  WHERE t.ts IS NOT NULL AND hour(t.ts) BETWEEN 1 AND 22 AND t.zone_id > 0
    AND d.cohort IN ('本科男','本科女','硕士男','硕士女','博士男','博士女')
  GROUP BY 1, 2, 3
)
SELECT hour, zone_id, cohort, n_trades, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY hour, zone_id) <> 0
            THEN amount / sum(amount) OVER (PARTITION BY hour, zone_id) END AS share
FROM per_cohort
