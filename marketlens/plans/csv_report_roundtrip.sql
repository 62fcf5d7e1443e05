-- Category report as text: whole numbers with thousands separators, half to even.
SELECT coalesce(category, 'Unknown category') AS Category,
       format('{:,.0f}', CAST(sum(purchase_amount) AS DOUBLE)) AS Revenue,
       format('{:,.0f}', CAST(count(*) AS DOUBLE)) AS Transactions,
       format('{:,.0f}', CAST(sum(purchase_amount) AS DOUBLE) / NULLIF(count(purchase_amount), 0)) AS Avg_Ticket
FROM purchases GROUP BY 1
