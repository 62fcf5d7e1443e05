-- For the 20 merchant ids (null included) with most rows: main city, main category
-- and the main city's dominant category, all by row count.
WITH p AS (
  SELECT merchant_id, city_id, coalesce(category, 'Unknown category') AS category FROM purchases
), top AS (
  SELECT merchant_id, count(*) AS total_sales FROM p GROUP BY merchant_id
  ORDER BY total_sales DESC, merchant_id ASC NULLS LAST LIMIT 20
), mc AS (
  SELECT merchant_id, city_id AS top_city, count(*) AS top_city_sales,
         row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, city_id ASC NULLS LAST) AS rn
  FROM p WHERE merchant_id IN (SELECT merchant_id FROM top) GROUP BY merchant_id, city_id
), mk AS (
  SELECT merchant_id, category AS merchant_top_category, count(*) AS merchant_category_sales,
         row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, category ASC) AS rn
  FROM p WHERE merchant_id IN (SELECT merchant_id FROM top) GROUP BY merchant_id, category
), ck AS (
  SELECT city_id, category AS city_dominant_category, count(*) AS city_category_sales,
         row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, category ASC) AS rn
  FROM p WHERE city_id IS NOT NULL GROUP BY city_id, category
)
SELECT t.merchant_id, t.total_sales, mc.top_city, mc.top_city_sales,
       mk.merchant_top_category, mk.merchant_category_sales,
       ck.city_dominant_category, ck.city_category_sales,
       CASE WHEN mk.merchant_top_category = ck.city_dominant_category
            THEN 'YES - Same category' ELSE 'NO - Different category' END AS correlation
FROM top t
JOIN mc ON t.merchant_id = mc.merchant_id AND mc.rn = 1
JOIN mk ON t.merchant_id = mk.merchant_id AND mk.rn = 1
JOIN ck ON mc.top_city = ck.city_id AND ck.rn = 1
