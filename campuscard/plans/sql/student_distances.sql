-- Distance of every pair of sampled students' visit vectors over the merchant index.
WITH sample AS (
  SELECT account_id FROM (
    SELECT account_id, degree || gender AS cohort,
           row_number() OVER (PARTITION BY degree || gender ORDER BY src_order) AS rn
    FROM student_accounts WHERE degree || gender IN ('本科男','本科女','硕士男','硕士女','博士男','博士女')) s
  WHERE rn <= CASE cohort WHEN '本科男' THEN 200 WHEN '本科女' THEN 100 WHEN '硕士男' THEN 100
                          WHEN '硕士女' THEN 50 WHEN '博士男' THEN 50 WHEN '博士女' THEN 25 END
), idx AS (
  SELECT DISTINCT merchant_id FROM shop_merchants
), v AS (
  SELECT account_id, merchant_id, count(*) AS visits
  FROM card_trades WHERE account_id IN (SELECT account_id FROM sample) GROUP BY 1, 2
), owners AS (
  SELECT DISTINCT account_id FROM v
), iv AS (
  SELECT * FROM v WHERE merchant_id IN (SELECT merchant_id FROM idx)
), norms AS (
  SELECT o.account_id, coalesce(sum(iv.visits * iv.visits), 0) AS n
  FROM owners o LEFT JOIN iv ON iv.account_id = o.account_id GROUP BY 1
), dots AS (
  SELECT x.account_id AS account_a, y.account_id AS account_b, sum(x.visits * y.visits) AS d
  FROM iv x JOIN iv y ON x.merchant_id = y.merchant_id AND x.account_id < y.account_id
  GROUP BY 1, 2
)
SELECT a.account_id AS account_a, b.account_id AS account_b,
       CAST(a.n + b.n - 2 * coalesce(d.d, 0) AS BIGINT) AS dist_sq,
       sqrt(CAST(a.n + b.n - 2 * coalesce(d.d, 0) AS DOUBLE)) AS distance
FROM norms a JOIN norms b ON a.account_id < b.account_id
LEFT JOIN dots d ON d.account_a = a.account_id AND d.account_b = b.account_id
