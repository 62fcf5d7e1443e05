-- Each non-null merchant id in its main city against that city's totals.
WITH pairs AS (
  SELECT merchant_id, city_id, count(*) AS n, sum(purchase_amount) AS revenue,
         count(purchase_amount) AS amounts
  FROM purchases GROUP BY ALL
), main AS (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY n DESC, city_id ASC NULLS LAST) AS rn
  FROM pairs WHERE merchant_id IS NOT NULL
), city AS (
  SELECT city_id, sum(revenue) AS city_revenue,
         CAST(sum(revenue) AS DOUBLE) / NULLIF(sum(amounts), 0) AS city_avg_ticket
  FROM pairs WHERE city_id IS NOT NULL GROUP BY city_id
)
SELECT m.merchant_id, m.city_id AS top_city, m.revenue AS merchant_revenue,
       CAST(m.revenue AS DOUBLE) / NULLIF(m.amounts, 0) AS merchant_avg_ticket, c.city_avg_ticket,
       (CAST(m.revenue AS DOUBLE) / NULLIF(m.amounts, 0)) / NULLIF(c.city_avg_ticket, 0) AS ticket_ratio,
       CAST(m.revenue AS DOUBLE) / NULLIF(CAST(c.city_revenue AS DOUBLE), 0) * 100 AS revenue_share_pct
FROM main m JOIN city c ON m.city_id = c.city_id
WHERE m.rn = 1
