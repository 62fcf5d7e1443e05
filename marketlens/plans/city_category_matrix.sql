-- KPIs per city and filled category with the pair's share of the city's rows.
WITH k AS (
  SELECT city_id, coalesce(category, 'Unknown category') AS category, sum(purchase_amount) AS revenue,
         count(*) AS transactions,
         CAST(sum(purchase_amount) AS DOUBLE) / NULLIF(count(purchase_amount), 0) AS avg_ticket
  FROM purchases GROUP BY ALL
)
SELECT *, round(transactions * 100.0 / sum(transactions) OVER (PARTITION BY city_id), 2) AS share_pct
FROM k
