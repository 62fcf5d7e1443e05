-- Names chosen for two or more merchant ids, with those ids' purchase volume.
WITH dim AS (
  SELECT merchant_id, min(CASE WHEN merchant_name <> '' THEN merchant_name END) AS merchant_name
  FROM merchants GROUP BY merchant_id
), shared AS (
  SELECT merchant_name, count(*) AS id_count FROM dim WHERE merchant_name IS NOT NULL
  GROUP BY merchant_name HAVING count(*) >= 2
)
SELECT s.merchant_name, s.id_count, count(p.merchant_id) AS transactions, sum(p.purchase_amount) AS revenue
FROM shared s JOIN dim d ON d.merchant_name = s.merchant_name
LEFT JOIN purchases p ON p.merchant_id = d.merchant_id
GROUP BY s.merchant_name, s.id_count
