-- Zero-filled visit-count vector of each sampled student with purchases, one slot per indexed merchant.
WITH sample AS (
  SELECT account_id FROM (
    SELECT account_id, degree || gender AS cohort,
           row_number() OVER (PARTITION BY degree || gender ORDER BY src_order) AS rn
    FROM student_accounts WHERE degree || gender IN ('本科男','本科女','硕士男','硕士女','博士男','博士女')) s
  WHERE rn <= CASE cohort WHEN '本科男' THEN 200 WHEN '本科女' THEN 100 WHEN '硕士男' THEN 100
                          WHEN '硕士女' THEN 50 WHEN '博士男' THEN 50 WHEN '博士女' THEN 25 END
), idx AS (
  SELECT merchant_id, row_number() OVER (ORDER BY merchant_id) - 1 AS idx
  FROM (SELECT DISTINCT merchant_id FROM shop_merchants WHERE merchant_id IS NOT NULL) m
), v AS (
  SELECT account_id, merchant_id, count(*) AS visits
  FROM card_trades WHERE account_id IN (SELECT account_id FROM sample) GROUP BY 1, 2
), owners AS (
  SELECT DISTINCT account_id FROM v
)
SELECT o.account_id,
       coalesce(list(CAST(coalesce(v.visits, 0) AS BIGINT) ORDER BY i.idx) FILTER (WHERE i.idx IS NOT NULL),
                CAST([] AS BIGINT[])) AS vector
FROM owners o LEFT JOIN idx i ON true
LEFT JOIN v ON v.account_id = o.account_id AND v.merchant_id = i.merchant_id
GROUP BY o.account_id
