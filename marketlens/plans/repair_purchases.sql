-- Purchases with misspelled merchant ids and wrong states of known cities repaired.
WITH listed AS (
  SELECT DISTINCT merchant_id AS id,
         translate(trim(merchant_id, E' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS key
  FROM merchants WHERE merchant_id IS NOT NULL
), fitting AS (
  SELECT key, min(id) AS id FROM listed GROUP BY key HAVING count(*) = 1
), states AS (
  SELECT city_id, state_id AS main_state,
         row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, state_id) AS place
  FROM purchases WHERE city_id <> -1 AND state_id <> -1 GROUP BY city_id, state_id
)
SELECT CASE WHEN p.merchant_id IN (SELECT id FROM listed) THEN p.merchant_id
            ELSE coalesce(f.id, p.merchant_id) END AS merchant_id,
       p.city_id, coalesce(s.main_state, p.state_id) AS state_id, p.category, p.purchase_date, p.purchase_amount, p.installments
FROM purchases p
LEFT JOIN fitting f
  ON translate(trim(p.merchant_id, E' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = f.key
LEFT JOIN states s ON p.city_id = s.city_id AND s.place = 1
