-- Revenue, transactions and mean ticket per filled category and hour, with the hour's rank.
WITH k AS (
  SELECT coalesce(category, 'Unknown category') AS category, hour(purchase_date) AS hour,
         sum(purchase_amount) AS revenue, count(*) AS transactions,
         CAST(sum(purchase_amount) AS DOUBLE) / NULLIF(count(purchase_amount), 0) AS avg_ticket
  FROM purchases GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY category
          ORDER BY revenue DESC NULLS LAST, hour ASC NULLS LAST) AS INTEGER) AS hour_rank
FROM k
