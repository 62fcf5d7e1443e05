-- Every merchant row as text, an empty name read as null.
SELECT merchant_id, CASE WHEN merchant_name <> '' THEN merchant_name END AS merchant_name FROM merchants
