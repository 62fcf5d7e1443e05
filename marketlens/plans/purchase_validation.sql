-- Failing rows and share per input check.
WITH n AS (SELECT count(*) AS total FROM purchases),
c AS (
  SELECT 'null_merchant_id' AS "check", count(*) FILTER (WHERE merchant_id IS NULL) AS failing_rows FROM purchases
  UNION ALL SELECT 'unlisted_merchant_id', count(*) FILTER (WHERE merchant_id IS NOT NULL
      AND merchant_id NOT IN (SELECT merchant_id FROM merchants)) FROM purchases
  UNION ALL SELECT 'null_city', count(*) FILTER (WHERE city_id IS NULL) FROM purchases
  UNION ALL SELECT 'null_category', count(*) FILTER (WHERE category IS NULL) FROM purchases
  UNION ALL SELECT 'null_purchase_date', count(*) FILTER (WHERE purchase_date IS NULL) FROM purchases
  UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE purchase_amount IS NULL) FROM purchases
  UNION ALL SELECT 'repeated_row', coalesce(sum(copies - 1), 0) FROM
      (SELECT count(*) AS copies FROM purchases
       GROUP BY merchant_id, city_id, state_id, category, purchase_date, purchase_amount, installments)
)
SELECT "check", CAST(failing_rows AS BIGINT) AS failing_rows,
       round(failing_rows * 100.0 / NULLIF(n.total, 0), 2) AS share_pct
FROM c, n
