-- Every (month, city, merchant) group with its name, sales and rank in the month and city.
WITH dim AS (
  SELECT merchant_id, min(CASE WHEN merchant_name <> '' THEN merchant_name END) AS merchant_name
  FROM merchants GROUP BY merchant_id
), s AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, city_id, merchant_id,
         sum(purchase_amount) AS total_sales, count(*) AS no_of_sales
  FROM purchases GROUP BY ALL
)
SELECT s.month, s.city_id, s.merchant_id, coalesce(d.merchant_name, s.merchant_id) AS merchant,
       s.total_sales, s.no_of_sales,
       CAST(row_number() OVER (PARTITION BY s.month, s.city_id
            ORDER BY s.total_sales DESC NULLS LAST, s.merchant_id ASC NULLS LAST) AS INTEGER) AS rank
FROM s LEFT JOIN dim d ON s.merchant_id = d.merchant_id
