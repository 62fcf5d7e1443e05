-- Per non-null city: rows, revenue, merchants, revenue per merchant and the leader's share.
WITH pairs AS (
  SELECT city_id, merchant_id, count(*) AS n FROM purchases WHERE city_id IS NOT NULL GROUP BY ALL
), c AS (
  SELECT city_id, count(*) AS transactions, sum(purchase_amount) AS revenue,
         count(DISTINCT merchant_id) AS merchants
  FROM purchases WHERE city_id IS NOT NULL GROUP BY city_id
)
SELECT c.city_id, c.transactions, c.revenue, c.merchants,
       CAST(c.revenue AS DOUBLE) / NULLIF(c.merchants, 0) AS revenue_per_merchant,
       round((SELECT max(n) FROM pairs WHERE pairs.city_id = c.city_id AND merchant_id IS NOT NULL)
             * 100.0 / c.transactions, 2) AS top_merchant_share_pct
FROM c
