-- Month, city and merchant sales over both deliveries, every row counted.
WITH dim AS (
  SELECT merchant_id, min(CASE WHEN merchant_name <> '' THEN merchant_name END) AS merchant_name
  FROM merchants GROUP BY merchant_id
), u AS (SELECT * FROM purchases UNION ALL SELECT * FROM late_purchases)
SELECT CAST(date_trunc('month', u.purchase_date) AS DATE) AS month, u.city_id, u.merchant_id,
       coalesce(d.merchant_name, u.merchant_id) AS merchant_name,
       sum(u.purchase_amount) AS total_sales, count(*) AS no_of_sales
FROM u LEFT JOIN dim d ON u.merchant_id = d.merchant_id
GROUP BY 1, 2, 3, 4
