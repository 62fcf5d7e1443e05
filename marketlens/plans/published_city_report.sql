-- City report as text: whole numbers with thousands separators, half to even.
WITH p AS (
  SELECT city_id, coalesce(category, 'Unknown category') AS category, purchase_amount
  FROM purchases WHERE city_id IS NOT NULL
), c AS (
  SELECT city_id, sum(purchase_amount) AS revenue, count(*) AS transactions,
         CAST(sum(purchase_amount) AS DOUBLE) / NULLIF(count(purchase_amount), 0) AS avg_ticket
  FROM p GROUP BY city_id
), k AS (
  SELECT city_id, category, count(*) AS n, sum(purchase_amount) AS revenue,
         row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, category ASC) AS rn
  FROM p GROUP BY city_id, category
)
SELECT CAST(c.city_id AS VARCHAR) AS City,
       format('{:,.0f}', CAST(c.revenue AS DOUBLE)) AS Revenue,
       format('{:,.0f}', CAST(c.transactions AS DOUBLE)) AS Transactions,
       format('{:,.0f}', c.avg_ticket) AS Avg_Ticket,
       k.category AS Top_Category,
       format('{:,.0f}', CAST(k.n AS DOUBLE)) AS Top_Category_Transactions,
       format('{:,.0f}', CAST(k.revenue AS DOUBLE)) AS Top_Category_Revenue
FROM c JOIN k ON c.city_id = k.city_id AND k.rn = 1
