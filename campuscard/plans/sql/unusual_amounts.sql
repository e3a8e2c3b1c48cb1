-- Purchases and refunds above 20 times the median sale of their merchant.
SELECT t.account_id, t.merchant_id, t.zone_id, t.ts, t.amount, t.batch, u.usual_amount
FROM card_trades t JOIN (
  SELECT merchant_id, median(amount) AS usual_amount FROM card_trades WHERE amount > 0 GROUP BY merchant_id
) u ON t.merchant_id = u.merchant_id
WHERE abs(t.amount) > 20 * u.usual_amount
