-- Refunds per merchant and reporting hour with their share of gross sales.
WITH names AS (
  SELECT merchant_id, max(regexp_replace(merchant_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS merchant_name
  FROM shop_merchants GROUP BY merchant_id
), sums AS (
  SELECT CAST(hour(ts) AS INTEGER) AS hour, merchant_id, count(*) FILTER (WHERE amount < 0) AS n_refunds,
         CAST(-sum(amount) FILTER (WHERE amount < 0) AS BIGINT) AS refund_amount,
         CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS BIGINT) AS gross_sales
  FROM card_trades WHERE amount IS NOT NULL AND hour(ts) BETWEEN 1 AND 22 GROUP BY 1, 2
)
SELECT s.hour, s.merchant_id, n.merchant_name, s.n_refunds, s.refund_amount, s.gross_sales,
       s.refund_amount / nullif(s.gross_sales, 0) AS refund_share
FROM sums s LEFT JOIN names n ON s.merchant_id = n.merchant_id WHERE s.n_refunds > 0
