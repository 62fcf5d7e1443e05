-- The 3 non-null cities and 2 filled categories with most revenue, ranked within kind.
WITH c AS (
  SELECT 'city' AS kind, CAST(row_number() OVER (ORDER BY sum(purchase_amount) DESC NULLS LAST, city_id) AS INTEGER) AS rank,
         CAST(city_id AS VARCHAR) AS value, sum(purchase_amount) AS revenue, count(*) AS transactions
  FROM purchases WHERE city_id IS NOT NULL GROUP BY city_id
), k AS (
  SELECT 'category' AS kind,
         CAST(row_number() OVER (ORDER BY sum(purchase_amount) DESC NULLS LAST, coalesce(category, 'Unknown category')) AS INTEGER) AS rank,
         coalesce(category, 'Unknown category') AS value, sum(purchase_amount) AS revenue, count(*) AS transactions
  FROM purchases GROUP BY coalesce(category, 'Unknown category')
)
SELECT * FROM c WHERE rank <= 3
UNION ALL
SELECT * FROM k WHERE rank <= 2
