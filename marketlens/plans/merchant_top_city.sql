-- Each merchant id's city with most rows (null last on ties) and its number of non-null cities.
WITH pairs AS (
  SELECT merchant_id, city_id, count(*) AS n FROM purchases GROUP BY ALL
), r AS (
  SELECT *, sum(n) OVER (PARTITION BY merchant_id) AS transactions,
         count(city_id) OVER (PARTITION BY merchant_id) AS city_count,
         row_number() OVER (PARTITION BY merchant_id ORDER BY n DESC, city_id ASC NULLS LAST) AS rn
  FROM pairs
)
SELECT merchant_id, CAST(transactions AS BIGINT) AS transactions, city_id AS top_city,
       n AS top_city_sales, city_count
FROM r WHERE rn = 1
