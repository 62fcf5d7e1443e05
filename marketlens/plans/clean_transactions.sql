-- One clean row per purchase: filled category, merchant name, month and hour buckets.
WITH dim AS (
  SELECT merchant_id, min(CASE WHEN merchant_name <> '' THEN merchant_name END) AS merchant_name
  FROM merchants GROUP BY merchant_id
)
SELECT p.merchant_id, coalesce(d.merchant_name, p.merchant_id) AS merchant_name, p.city_id, p.state_id,
       coalesce(p.category, 'Unknown category') AS category, p.purchase_date, p.purchase_amount,
       p.installments, CAST(date_trunc('month', p.purchase_date) AS DATE) AS month,
       strftime(CAST(date_trunc('month', p.purchase_date) AS DATE), '%b %Y') AS month_label,
       hour(p.purchase_date) AS hour
FROM purchases p LEFT JOIN dim d ON p.merchant_id = d.merchant_id
