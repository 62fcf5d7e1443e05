-- Active merchant ids per month and those with no purchase the following month.
WITH a AS (
  SELECT DISTINCT merchant_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month
  FROM purchases WHERE merchant_id IS NOT NULL AND purchase_date IS NOT NULL
), l AS (SELECT max(month) AS last FROM a)
SELECT a.month, count(*) AS active_merchants,
       CASE WHEN a.month < l.last THEN count(*) FILTER (WHERE n.merchant_id IS NULL) END AS churned_merchants
FROM a CROSS JOIN l
LEFT JOIN a n ON n.merchant_id = a.merchant_id AND n.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)
GROUP BY a.month, l.last
