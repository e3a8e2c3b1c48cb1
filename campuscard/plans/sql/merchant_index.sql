-- Distinct merchant ids numbered 0..n-1 in text order.
SELECT merchant_id, CAST(row_number() OVER (ORDER BY merchant_id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT merchant_id FROM shop_merchants WHERE merchant_id IS NOT NULL) m
