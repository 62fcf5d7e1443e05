-- Mean non-null purchase amount per merchant name and state.
WITH dim AS (
  SELECT merchant_id, min(CASE WHEN merchant_name <> '' THEN merchant_name END) AS merchant_name
  FROM merchants GROUP BY merchant_id
)
SELECT coalesce(d.merchant_name, p.merchant_id) AS merchant, p.state_id,
       CAST(sum(p.purchase_amount) AS DOUBLE) / NULLIF(count(p.purchase_amount), 0) AS average_amount
FROM purchases p LEFT JOIN dim d ON p.merchant_id = d.merchant_id
GROUP BY 1, 2
