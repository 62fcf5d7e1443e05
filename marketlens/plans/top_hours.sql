-- Top 3 hours by revenue within each filled category, as HH00 labels.
WITH rev AS (
  SELECT coalesce(category, 'Unknown category') AS category, hour(purchase_date) AS hour,
         sum(purchase_amount) AS revenue
  FROM purchases GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category
           ORDER BY revenue DESC NULLS LAST, hour ASC NULLS LAST) AS rank
  FROM rev
)
SELECT category AS product_category, CAST(rank AS INTEGER) AS rank,
       CASE WHEN hour IS NOT NULL THEN lpad(CAST(hour AS VARCHAR), 2, '0') || '00' END AS hour
FROM ranked WHERE rank <= 3
