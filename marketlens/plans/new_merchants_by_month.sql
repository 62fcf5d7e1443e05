-- Active and first-seen merchant ids per month, and the new ids' revenue that month.
WITH r AS (
  SELECT merchant_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month, purchase_amount
  FROM purchases WHERE merchant_id IS NOT NULL AND purchase_date IS NOT NULL
), f AS (SELECT merchant_id, min(month) AS first_month FROM r GROUP BY merchant_id)
SELECT r.month, count(DISTINCT r.merchant_id) AS active_merchants,
       count(DISTINCT CASE WHEN r.month = f.first_month THEN r.merchant_id END) AS new_merchants,
       sum(CASE WHEN r.month = f.first_month THEN r.purchase_amount END) AS new_merchant_revenue
FROM r JOIN f USING (merchant_id) GROUP BY r.month
