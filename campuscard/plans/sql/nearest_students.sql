-- The 10 nearest other students of every student by squared visit-count distance, ties by id.
WITH idx AS (
  SELECT DISTINCT merchant_id FROM shop_merchants WHERE merchant_id IS NOT NULL
), iv AS (
  SELECT account_id, merchant_id, count(*) AS visits FROM card_trades
  WHERE account_id IN (SELECT account_id FROM student_accounts) AND merchant_id IN (SELECT merchant_id FROM idx)
  GROUP BY 1, 2
), norms AS (
  SELECT account_id, sum(visits * visits) AS n FROM iv GROUP BY 1
), dots AS (
  SELECT x.account_id AS a, y.account_id AS b, sum(x.visits * y.visits) AS d
  FROM iv x JOIN iv y ON x.merchant_id = y.merchant_id AND x.account_id <> y.account_id GROUP BY 1, 2
), pairs AS (
  SELECT p.account_id, q.account_id AS neighbour_id, CAST(p.n + q.n - 2 * coalesce(d.d, 0) AS BIGINT) AS dist_sq
  FROM norms p JOIN norms q ON p.account_id <> q.account_id
  LEFT JOIN dots d ON d.a = p.account_id AND d.b = q.account_id
)
SELECT account_id, CAST(rank AS INTEGER) AS rank, neighbour_id, dist_sq FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY dist_sq, neighbour_id) AS rank FROM pairs) r
WHERE rank <= 10
