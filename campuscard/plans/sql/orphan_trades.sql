-- Purchases whose card or merchant is missing from its file.
SELECT t.*, a.account_id IS NULL AS unknown_account, m.merchant_id IS NULL AS unknown_merchant
FROM card_trades t
LEFT JOIN (SELECT DISTINCT account_id FROM student_accounts) a ON t.account_id = a.account_id
LEFT JOIN (SELECT DISTINCT merchant_id FROM shop_merchants) m ON t.merchant_id = m.merchant_id
WHERE a.account_id IS NULL OR m.merchant_id IS NULL
