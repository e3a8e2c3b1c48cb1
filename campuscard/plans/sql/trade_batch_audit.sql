-- Per export batch: rows, repeats, unknown keys, nulls, bad zones and refunds.
WITH groups AS (
  SELECT account_id, merchant_id, zone_id, ts, amount, batch, count(*) AS c
  FROM card_trades GROUP BY ALL
), repeats AS (
  SELECT batch, sum(c - 1) AS n_repeats FROM groups GROUP BY batch
)
SELECT t.batch, count(*) AS n_rows, CAST(any_value(r.n_repeats) AS BIGINT) AS n_repeats,
       count(*) FILTER (WHERE t.account_id NOT IN (SELECT account_id FROM student_accounts)) AS n_unknown_account,
       count(*) FILTER (WHERE t.merchant_id NOT IN (SELECT merchant_id FROM shop_merchants)) AS n_unknown_merchant,
       count(*) FILTER (WHERE t.ts IS NULL) AS n_null_ts,
       count(*) FILTER (WHERE t.amount IS NULL) AS n_null_amount,
       count(*) FILTER (WHERE t.zone_id IS NULL OR t.zone_id <= 0) AS n_bad_zone,
       count(*) FILTER (WHERE t.amount < 0) AS n_refunds
FROM card_trades t JOIN repeats r ON t.batch = r.batch
GROUP BY t.batch
