-- Row count, revenue and first and last purchase time.
SELECT count(*) AS transactions, sum(purchase_amount) AS revenue,
       min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase
FROM purchases
