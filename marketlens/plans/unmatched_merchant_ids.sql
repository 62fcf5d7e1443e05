-- Non-null purchase ids missing from the merchant list, with volume and a normalized match flag.
SELECT merchant_id, count(*) AS transactions, sum(purchase_amount) AS revenue,
       min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
       upper(regexp_replace(merchant_id, '^\s+|\s+$', '', 'g')) IN
         (SELECT upper(regexp_replace(merchant_id, '^\s+|\s+$', '', 'g')) FROM merchants) AS normalized_match
FROM purchases
WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchants)
GROUP BY merchant_id
