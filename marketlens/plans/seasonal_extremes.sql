-- Peak and slowest month by revenue (ties to the earliest) and the uplift between them.
WITH m AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, sum(purchase_amount) AS revenue
  FROM purchases WHERE purchase_date IS NOT NULL GROUP BY 1
  HAVING sum(purchase_amount) IS NOT NULL
), p AS (SELECT * FROM m ORDER BY revenue DESC, month LIMIT 1),
s AS (SELECT * FROM m ORDER BY revenue ASC, month LIMIT 1)
SELECT p.month AS peak_month, strftime(p.month, '%b %Y') AS peak_label, p.revenue AS peak_revenue,
       s.month AS slow_month, strftime(s.month, '%b %Y') AS slow_label, s.revenue AS slow_revenue,
       round(CAST(p.revenue - s.revenue AS DOUBLE) / NULLIF(CAST(s.revenue AS DOUBLE), 0) * 100, 1) AS uplift_pct
FROM p, s
