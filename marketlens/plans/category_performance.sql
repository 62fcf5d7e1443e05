-- Revenue, transactions and mean ticket per filled category.
SELECT coalesce(category, 'Unknown category') AS category, sum(purchase_amount) AS revenue,
       count(*) AS transactions,
       CAST(sum(purchase_amount) AS DOUBLE) / NULLIF(count(purchase_amount), 0) AS avg_ticket
FROM purchases GROUP BY 1
