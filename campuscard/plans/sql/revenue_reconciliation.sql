-- Purchases of each revenue report by the causes that keep them out of it.
WITH cohorts AS (
  SELECT account_id, max(degree || gender) AS cohort FROM student_accounts GROUP BY 1
), judged AS (
  SELECT t.amount,
         CASE WHEN coalesce(c.cohort, '') NOT IN ('本科男','本科女','硕士男','硕士女','博士男','博士女') THEN 'cohort' END AS cohort,
         CASE WHEN ts IS NULL OR hour(ts) NOT BETWEEN 1 AND 22 THEN 'hour' END AS hour,
         CASE WHEN t.merchant_id NOT IN (SELECT merchant_id FROM shop_merchants) THEN 'merchant' END AS merchant,
         CASE WHEN t.zone_id IS NULL OR t.zone_id <= 0 THEN 'zone' END AS zone
  FROM card_trades t LEFT JOIN cohorts c USING (account_id) WHERE amount IS NOT NULL
), reported AS (
  SELECT 'hourly_revenue' AS report, concat_ws('+', hour, zone) AS causes, amount FROM judged
  UNION ALL SELECT 'cohort_hourly_spend', concat_ws('+', cohort, hour), amount FROM judged
  UNION ALL SELECT 'merchant_revenue', coalesce(merchant, ''), amount FROM judged
  UNION ALL SELECT 'merchant_hourly_revenue', concat_ws('+', hour, merchant), amount FROM judged
)
SELECT report, CASE WHEN causes = '' THEN 'counted' ELSE causes END AS left_out_for, count(*) AS n_trades,
       CAST(sum(amount) AS BIGINT) AS amount
FROM reported GROUP BY 1, 2
