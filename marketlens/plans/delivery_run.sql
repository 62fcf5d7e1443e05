-- Rows of the history, rows sent again and new rows per month, with the revenue of history and new rows.
WITH marked AS (
  SELECT l.*, EXISTS (
    SELECT 1 FROM purchases p
    WHERE p.merchant_id IS NOT DISTINCT FROM l.merchant_id AND p.city_id IS NOT DISTINCT FROM l.city_id
      AND p.state_id IS NOT DISTINCT FROM l.state_id AND p.category IS NOT DISTINCT FROM l.category
      AND p.purchase_date IS NOT DISTINCT FROM l.purchase_date AND p.purchase_amount IS NOT DISTINCT FROM l.purchase_amount
      AND p.installments IS NOT DISTINCT FROM l.installments
  ) AS resent
  FROM late_purchases l
), u AS (
  SELECT purchase_date, purchase_amount, 'history' AS kind FROM purchases
  UNION ALL
  SELECT purchase_date, purchase_amount, CASE WHEN resent THEN 'resent' ELSE 'added' END FROM marked
)
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month,
       count(*) FILTER (kind = 'history') AS history_rows, count(*) FILTER (kind = 'resent') AS resent_rows,
       count(*) FILTER (kind = 'added') AS added_rows, sum(purchase_amount) FILTER (kind <> 'resent') AS revenue
FROM u GROUP BY 1
