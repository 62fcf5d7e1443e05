-- Merchants per first-purchase month and how many buy again 1, 3 and 6 months later.
WITH a AS (
  SELECT DISTINCT merchant_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month
  FROM purchases WHERE merchant_id IS NOT NULL AND purchase_date IS NOT NULL
), f AS (SELECT merchant_id, min(month) AS cohort_month FROM a GROUP BY merchant_id),
g AS (
  SELECT f.cohort_month, date_diff('month', f.cohort_month, a.month) AS age
  FROM a JOIN f USING (merchant_id)
), l AS (SELECT max(month) AS last FROM a),
c AS (
  SELECT cohort_month, count(*) FILTER (WHERE age = 0) AS merchants,
         count(*) FILTER (WHERE age = 1) AS n1, count(*) FILTER (WHERE age = 3) AS n3,
         count(*) FILTER (WHERE age = 6) AS n6
  FROM g GROUP BY cohort_month
)
SELECT cohort_month, merchants,
  CASE WHEN cohort_month + INTERVAL 1 MONTH <= l.last THEN n1 END AS active_after_1,
  CASE WHEN cohort_month + INTERVAL 1 MONTH <= l.last THEN round(n1 * 100.0 / merchants, 1) END AS retention_1_pct,
  CASE WHEN cohort_month + INTERVAL 3 MONTH <= l.last THEN n3 END AS active_after_3,
  CASE WHEN cohort_month + INTERVAL 3 MONTH <= l.last THEN round(n3 * 100.0 / merchants, 1) END AS retention_3_pct,
  CASE WHEN cohort_month + INTERVAL 6 MONTH <= l.last THEN n6 END AS active_after_6,
  CASE WHEN cohort_month + INTERVAL 6 MONTH <= l.last THEN round(n6 * 100.0 / merchants, 1) END AS retention_6_pct
FROM c, l
