-- City KPIs for non-null cities with the most frequent filled category.
WITH p AS (
  SELECT city_id, coalesce(category, 'Unknown category') AS category, purchase_amount
  FROM purchases WHERE city_id IS NOT NULL
), c AS (
  SELECT city_id, sum(purchase_amount) AS revenue, count(*) AS transactions,
         CAST(sum(purchase_amount) AS DOUBLE) / NULLIF(count(purchase_amount), 0) AS avg_ticket
  FROM p GROUP BY city_id
), k AS (
  SELECT city_id, category AS top_category, count(*) AS top_category_transactions,
         sum(purchase_amount) AS top_category_revenue,
         row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, category ASC) AS rn
  FROM p GROUP BY city_id, category
)
SELECT c.*, k.top_category, k.top_category_transactions, k.top_category_revenue
FROM c JOIN k ON c.city_id = k.city_id AND k.rn = 1
