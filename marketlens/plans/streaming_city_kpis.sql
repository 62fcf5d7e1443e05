-- Revenue, transactions and mean ticket per non-null city.
SELECT city_id, sum(purchase_amount) AS revenue, count(*) AS transactions,
       CAST(sum(purchase_amount) AS DOUBLE) / NULLIF(count(purchase_amount), 0) AS avg_ticket
FROM purchases WHERE city_id IS NOT NULL GROUP BY city_id
