-- Top 5 merchants by revenue per month and city, names from the deduplicated list.
WITH dim AS (
  SELECT merchant_id, min(CASE WHEN merchant_name <> '' THEN merchant_name END) AS merchant_name
  FROM merchants GROUP BY merchant_id
), sales AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, city_id, merchant_id,
         sum(purchase_amount) AS total_sales, count(*) AS no_of_sales
  FROM purchases GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month, city_id
           ORDER BY total_sales DESC NULLS LAST, merchant_id ASC NULLS LAST) AS rank
  FROM sales
)
SELECT r.month, r.city_id, CAST(r.rank AS INTEGER) AS rank, r.merchant_id,
       coalesce(d.merchant_name, r.merchant_id) AS merchant, r.total_sales, r.no_of_sales
FROM ranked r LEFT JOIN dim d ON r.merchant_id = d.merchant_id
WHERE r.rank <= 5
