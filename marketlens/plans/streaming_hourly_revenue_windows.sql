-- Revenue and rows per one-hour window of the purchase date.
SELECT date_trunc('hour', purchase_date) AS window_start, sum(purchase_amount) AS revenue,
       count(*) AS transactions
FROM purchases WHERE purchase_date IS NOT NULL GROUP BY 1
