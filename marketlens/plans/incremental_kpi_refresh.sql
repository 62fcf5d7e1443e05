-- KPIs per city, category, month, hour and installment type over both deliveries.
WITH u AS (SELECT * FROM purchases UNION ALL SELECT * FROM late_purchases),
k AS (
  SELECT 'city' AS dimension, CAST(city_id AS VARCHAR) AS value, purchase_amount FROM u WHERE city_id IS NOT NULL
  UNION ALL SELECT 'category', coalesce(category, 'Unknown category'), purchase_amount FROM u
  UNION ALL SELECT 'month', strftime(CAST(date_trunc('month', purchase_date) AS DATE), '%Y-%m-%d'), purchase_amount FROM u
  UNION ALL SELECT 'hour', CAST(hour(purchase_date) AS VARCHAR), purchase_amount FROM u
  UNION ALL SELECT 'installment_type',
    CASE WHEN installments > 1 THEN 'With Installments' ELSE 'Without Installments' END, purchase_amount FROM u
)
SELECT dimension, value, sum(purchase_amount) AS revenue, count(*) AS transactions,
       CAST(sum(purchase_amount) AS DOUBLE) / NULLIF(count(purchase_amount), 0) AS avg_ticket
FROM k GROUP BY 1, 2
