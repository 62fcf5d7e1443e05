-- KPIs per filled category and calendar month.
SELECT coalesce(category, 'Unknown category') AS category,
       CAST(date_trunc('month', purchase_date) AS DATE) AS month,
       strftime(CAST(date_trunc('month', purchase_date) AS DATE), '%b %Y') AS month_label,
       sum(purchase_amount) AS revenue, count(*) AS transactions,
       CAST(sum(purchase_amount) AS DOUBLE) / NULLIF(count(purchase_amount), 0) AS avg_ticket
FROM purchases GROUP BY 1, 2, 3
