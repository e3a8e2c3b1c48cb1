-- Per listed merchant: purchasing cards, regulars (at least 10 purchases there), revenue and the regulars' share.
WITH names AS (
  SELECT merchant_id, max(regexp_replace(merchant_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS merchant_name
  FROM shop_merchants GROUP BY merchant_id
), per_card AS (
  SELECT merchant_id, account_id, count(*) AS visits, coalesce(sum(amount), 0) AS spend
  FROM card_trades GROUP BY 1, 2
), per_merchant AS (
  SELECT merchant_id, count(*) AS n_cards, count(*) FILTER (WHERE visits >= 10) AS n_regulars,
         sum(spend) AS revenue, sum(CASE WHEN visits >= 10 THEN spend ELSE 0 END) AS regular_revenue
  FROM per_card GROUP BY 1
)
SELECT n.merchant_id, n.merchant_name, coalesce(p.n_cards, 0) AS n_cards, coalesce(p.n_regulars, 0) AS n_regulars,
       CAST(coalesce(p.revenue, 0) AS BIGINT) AS revenue, CAST(coalesce(p.regular_revenue, 0) AS BIGINT) AS regular_revenue,
       CASE WHEN coalesce(p.revenue, 0) <> 0 THEN CAST(coalesce(p.regular_revenue, 0) AS DOUBLE) / p.revenue END AS regular_share
FROM names n LEFT JOIN per_merchant p ON n.merchant_id = p.merchant_id
