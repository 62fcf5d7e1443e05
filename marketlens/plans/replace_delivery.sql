-- Month, city and merchant sales over purchases and the corrected late delivery.
WITH dim AS (
  SELECT merchant_id, min(CASE WHEN merchant_name <> '' THEN merchant_name END) AS merchant_name
  FROM merchants GROUP BY merchant_id
), corrected AS (
  SELECT l.* REPLACE (l.purchase_date - INTERVAL 3 HOUR AS purchase_date)
  FROM late_purchases l
  WHERE NOT EXISTS (
    SELECT 1 FROM purchases p
    WHERE p.merchant_id IS NOT DISTINCT FROM l.merchant_id AND p.city_id IS NOT DISTINCT FROM l.city_id
      AND p.state_id IS NOT DISTINCT FROM l.state_id AND p.category IS NOT DISTINCT FROM l.category
      AND p.purchase_date IS NOT DISTINCT FROM l.purchase_date AND p.purchase_amount IS NOT DISTINCT FROM l.purchase_amount
      AND p.installments IS NOT DISTINCT FROM l.installments
  )
), u AS (SELECT * FROM purchases UNION ALL SELECT * FROM corrected)
SELECT CAST(date_trunc('month', u.purchase_date) AS DATE) AS month, u.city_id, u.merchant_id,
       coalesce(d.merchant_name, u.merchant_id) AS merchant_name,
       sum(u.purchase_amount) AS total_sales, count(*) AS no_of_sales
FROM u LEFT JOIN dim d ON u.merchant_id = d.merchant_id
GROUP BY 1, 2, 3, 4
