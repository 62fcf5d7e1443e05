-- The advice to a new merchant: eight areas with the pick and its revenue or net profit.
WITH p AS (
  SELECT *, CAST(date_trunc('month', purchase_date) AS DATE) AS month, hour(purchase_date) AS h
  FROM purchases WHERE purchase_amount IS NOT NULL
), cities AS (
  SELECT 'City ' || city_id AS pick, sum(purchase_amount) AS revenue,
         row_number() OVER (ORDER BY sum(purchase_amount) DESC, city_id) AS place
  FROM p WHERE city_id <> -1 GROUP BY city_id
), categories AS (
  SELECT 'Category ' || category AS pick, sum(purchase_amount) AS revenue,
         row_number() OVER (ORDER BY sum(purchase_amount) DESC, category) AS place
  FROM p WHERE category <> '' GROUP BY category
), months AS (
  SELECT strftime(month, '%b %Y') AS pick, sum(purchase_amount) AS revenue,
         row_number() OVER (ORDER BY sum(purchase_amount) DESC, month) AS place
  FROM p WHERE month IS NOT NULL GROUP BY month
), windows AS (
  SELECT w.pick, sum(purchase_amount) AS revenue,
         row_number() OVER (ORDER BY sum(purchase_amount) DESC, w.e - w.b) AS most,
         row_number() OVER (ORDER BY sum(purchase_amount) * (840 // (w.e - w.b)) DESC, w.e - w.b) AS efficient
  FROM p JOIN (VALUES ('8-22', 8, 22), ('9-21', 9, 21), ('10-20', 10, 20)) w(pick, b, e) ON p.h >= w.b AND p.h < w.e
  GROUP BY w.pick, w.b, w.e
), installments AS (
  SELECT CAST(sum(purchase_amount) AS DECIMAL(28,2)) * 0.221375 AS profit FROM p WHERE installments > 1
), found AS (
  SELECT 'Primary City' AS area, pick, revenue FROM cities WHERE place = 1
  UNION ALL SELECT 'Secondary City', pick, revenue FROM cities WHERE place = 2
  UNION ALL SELECT 'Primary Category', pick, revenue FROM categories WHERE place = 1
  UNION ALL SELECT 'Secondary Category', pick, revenue FROM categories WHERE place = 2
  UNION ALL SELECT 'Seasonal Strategy', pick, revenue FROM months WHERE place = 1
  UNION ALL SELECT 'Operating Hours (Max Revenue)', pick, revenue FROM windows WHERE most = 1
  UNION ALL SELECT 'Operating Hours (Efficient)', pick, revenue FROM windows WHERE efficient = 1
  UNION ALL SELECT 'Installments', CASE WHEN profit > 0 THEN 'Accept' ELSE 'Reject' END, round_even(profit, 2)
  FROM installments WHERE profit IS NOT NULL
)
SELECT a.area, f.pick AS recommendation, format('{:,.2f}', CAST(f.revenue AS DOUBLE)) AS amount
FROM (VALUES ('Primary City'), ('Secondary City'), ('Primary Category'), ('Secondary Category'), ('Seasonal Strategy'),
             ('Operating Hours (Max Revenue)'), ('Operating Hours (Efficient)'), ('Installments')) a(area)
LEFT JOIN found f USING (area)
