-- All 24 hours with revenue, share of the total (null hours included) and running share.
WITH h AS (
  SELECT hour(purchase_date) AS hour, sum(purchase_amount) AS revenue, count(*) AS transactions
  FROM purchases GROUP BY 1
), t AS (SELECT CAST(sum(purchase_amount) AS DOUBLE) AS total FROM purchases),
d AS (
  SELECT CAST(g.hour AS INTEGER) AS hour, coalesce(h.revenue, 0) AS revenue,
         coalesce(h.transactions, 0) AS transactions
  FROM range(24) g(hour) LEFT JOIN h ON h.hour = g.hour
)
SELECT hour, revenue, transactions,
       CAST(revenue AS DOUBLE) / NULLIF(t.total, 0) * 100 AS share_pct,
       CAST(sum(revenue) OVER (ORDER BY hour) AS DOUBLE) / NULLIF(t.total, 0) * 100 AS cumulative_share_pct
FROM d, t
