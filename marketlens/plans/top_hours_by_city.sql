-- Top 3 hours by revenue per non-null city.
WITH h AS (
  SELECT city_id, hour(purchase_date) AS hour, sum(purchase_amount) AS revenue, count(*) AS transactions
  FROM purchases WHERE city_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY revenue DESC NULLS LAST, hour ASC) AS rank
  FROM h
)
SELECT city_id, CAST(rank AS INTEGER) AS rank, hour, revenue, transactions FROM r WHERE rank <= 3
