-- Seven-column combinations present in both deliveries, with copies in each.
WITH a AS (SELECT *, count(*) AS purchases_copies FROM purchases GROUP BY ALL),
b AS (SELECT *, count(*) AS late_copies FROM late_purchases GROUP BY ALL)
SELECT a.*, b.late_copies FROM a JOIN b
  ON a.merchant_id IS NOT DISTINCT FROM b.merchant_id AND a.city_id IS NOT DISTINCT FROM b.city_id
 AND a.state_id IS NOT DISTINCT FROM b.state_id AND a.category IS NOT DISTINCT FROM b.category
 AND a.purchase_date IS NOT DISTINCT FROM b.purchase_date
 AND a.purchase_amount IS NOT DISTINCT FROM b.purchase_amount
 AND a.installments IS NOT DISTINCT FROM b.installments
