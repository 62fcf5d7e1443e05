-- KPIs per state with distinct non-null cities and merchant ids.
SELECT state_id, sum(purchase_amount) AS revenue, count(*) AS transactions,
       CAST(sum(purchase_amount) AS DOUBLE) / NULLIF(count(purchase_amount), 0) AS avg_ticket,
       count(DISTINCT city_id) AS cities, count(DISTINCT merchant_id) AS merchants
FROM purchases GROUP BY state_id
