-- Revenue, transactions and mean ticket per hour of the day.
SELECT hour(purchase_date) AS hour, sum(purchase_amount) AS revenue, count(*) AS transactions,
       CAST(sum(purchase_amount) AS DOUBLE) / NULLIF(count(purchase_amount), 0) AS avg_ticket
FROM purchases GROUP BY 1
