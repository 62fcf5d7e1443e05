-- Matching share among the busiest merchant ids compared with their main city's category.
WITH p AS (
  SELECT merchant_id, city_id, coalesce(category, 'Unknown category') AS category FROM purchases
), top AS (
  SELECT merchant_id FROM p GROUP BY merchant_id
  ORDER BY count(*) DESC, merchant_id ASC NULLS LAST LIMIT 20
), mc AS (
  SELECT merchant_id, city_id,
         row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, city_id ASC NULLS LAST) AS rn
  FROM p WHERE merchant_id IN (SELECT merchant_id FROM top) GROUP BY merchant_id, city_id
), mk AS (
  SELECT merchant_id, category,
         row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, category ASC) AS rn
  FROM p WHERE merchant_id IN (SELECT merchant_id FROM top) GROUP BY merchant_id, category
), ck AS (
  SELECT city_id, category,
         row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, category ASC) AS rn
  FROM p WHERE city_id IS NOT NULL GROUP BY city_id, category
), a AS (
  SELECT mk.category = ck.category AS same
  FROM top t JOIN mc ON t.merchant_id = mc.merchant_id AND mc.rn = 1
  JOIN mk ON t.merchant_id = mk.merchant_id AND mk.rn = 1
  JOIN ck ON mc.city_id = ck.city_id AND ck.rn = 1
)
SELECT count(*) AS merchants, count(*) FILTER (WHERE same) AS matching,
       round(count(*) FILTER (WHERE same) * 100.0 / NULLIF(count(*), 0), 1) AS match_pct
FROM a
