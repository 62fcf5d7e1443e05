-- The 20 merchant ids (null id included) with most rows, with names and revenue.
WITH dim AS (
  SELECT merchant_id, min(CASE WHEN merchant_name <> '' THEN merchant_name END) AS merchant_name
  FROM merchants GROUP BY merchant_id
), t AS (
  SELECT merchant_id, count(*) AS transactions, sum(purchase_amount) AS revenue,
         row_number() OVER (ORDER BY count(*) DESC, merchant_id ASC NULLS LAST) AS rank
  FROM purchases GROUP BY merchant_id
)
SELECT CAST(t.rank AS INTEGER) AS rank, t.merchant_id, coalesce(d.merchant_name, t.merchant_id) AS merchant,
       t.transactions, t.revenue
FROM t LEFT JOIN dim d ON t.merchant_id = d.merchant_id
WHERE t.rank <= 20
