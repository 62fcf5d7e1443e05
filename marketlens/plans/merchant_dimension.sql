-- One row per listed merchant id with its smallest usable name and listing count.
SELECT merchant_id, min(CASE WHEN merchant_name <> '' THEN merchant_name END) AS merchant_name,
       count(*) AS listed_rows
FROM merchants GROUP BY merchant_id
