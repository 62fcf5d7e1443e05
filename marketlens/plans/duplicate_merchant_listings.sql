-- Merchant ids listed two or more times, with distinct usable names and the kept name.
SELECT merchant_id, count(*) AS listed_rows,
       count(DISTINCT CASE WHEN merchant_name <> '' THEN merchant_name END) AS distinct_names,
       min(CASE WHEN merchant_name <> '' THEN merchant_name END) AS kept_name
FROM merchants GROUP BY merchant_id HAVING count(*) >= 2
