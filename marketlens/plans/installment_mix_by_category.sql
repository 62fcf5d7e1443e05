-- Rows and revenue per filled category and stored installment count, with the share of the category.
WITH m AS (
  SELECT coalesce(category, 'Unknown category') AS category, installments, count(*) AS transactions,
         sum(purchase_amount) AS revenue
  FROM purchases GROUP BY ALL
)
SELECT *, round(transactions * 100.0 / sum(transactions) OVER (PARTITION BY category), 2) AS share_pct
FROM m
