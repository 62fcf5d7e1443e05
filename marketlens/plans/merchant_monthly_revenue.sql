-- Revenue and rows per merchant and month with revenue to date over dated months.
WITH m AS (
  SELECT merchant_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month,
         sum(purchase_amount) AS revenue, count(*) AS transactions
  FROM purchases GROUP BY ALL
)
SELECT merchant_id, month, revenue, transactions,
       CASE WHEN month IS NOT NULL THEN
         sum(CASE WHEN month IS NOT NULL THEN revenue END) OVER (
           PARTITION BY merchant_id ORDER BY month ASC NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS revenue_to_date
FROM m
