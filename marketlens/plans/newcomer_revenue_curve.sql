-- Revenue of merchants that started after the first month, per city and month since their start.
WITH p AS (
  SELECT translate(trim(merchant_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS merchant,
         CAST(date_trunc('month', purchase_date) AS DATE) AS month, city_id, purchase_amount
  FROM purchases WHERE merchant_id IS NOT NULL AND purchase_date IS NOT NULL
), homes AS (
  SELECT merchant, city_id, row_number() OVER (PARTITION BY merchant ORDER BY count(*) DESC, city_id) AS place
  FROM p WHERE city_id IS NOT NULL GROUP BY merchant, city_id
), newcomers AS (
  SELECT s.merchant, h.city_id, s.start
  FROM (SELECT merchant, min(month) AS start FROM p GROUP BY merchant) s JOIN homes h ON h.merchant = s.merchant AND h.place = 1
  WHERE s.start > (SELECT min(month) FROM p)
), months AS (
  SELECT merchant, city_id, start, CAST(unnest(generate_series(CAST(start AS TIMESTAMP), (SELECT CAST(max(month) AS TIMESTAMP) FROM p), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM newcomers
), sales AS (
  SELECT merchant, month, coalesce(sum(purchase_amount), 0) AS revenue FROM p GROUP BY ALL
), numbered AS (
  SELECT m.city_id, CAST(date_diff('month', m.start, m.month) + 1 AS INTEGER) AS month_no, s.merchant AS seller, s.revenue
  FROM months m LEFT JOIN sales s ON s.merchant = m.merchant AND s.month = m.month
)
SELECT city_id, month_no, count(*) AS newcomers, count(seller) AS selling, coalesce(sum(revenue), 0) AS revenue,
       CAST(coalesce(sum(revenue), 0) AS DOUBLE) / count(*) AS revenue_per_newcomer
FROM numbered GROUP BY city_id, month_no
