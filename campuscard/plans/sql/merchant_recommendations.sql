-- Per student, the five unvisited merchants most like the visited ones, by the cosine of their visitors.
WITH visited AS (
  SELECT DISTINCT account_id, merchant_id FROM card_trades
  WHERE account_id IN (SELECT account_id FROM student_accounts) AND merchant_id IN (SELECT merchant_id FROM shop_merchants)
), visitors AS (
  SELECT merchant_id, count(*) AS n FROM visited GROUP BY 1
), likeness AS (
  SELECT a.merchant_id AS m, b.merchant_id AS o, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS likeness
  FROM visited a JOIN visited b USING (account_id)
  JOIN visitors x ON x.merchant_id = a.merchant_id JOIN visitors y ON y.merchant_id = b.merchant_id
  GROUP BY 1, 2
), scores AS (
  SELECT v.account_id, l.m AS merchant_id, round(sum(l.likeness), 6) AS score
  FROM visited v JOIN likeness l ON l.o = v.merchant_id
  WHERE NOT EXISTS (SELECT 1 FROM visited w WHERE w.account_id = v.account_id AND w.merchant_id = l.m)
  GROUP BY 1, 2 HAVING round(sum(l.likeness), 6) > 0
)
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY score DESC, merchant_id) AS INTEGER) AS rank,
       merchant_id, score
FROM scores QUALIFY rank <= 5
