-- Each city's (null included) most frequent filled category and its share of the city's rows.
WITH pairs AS (
  SELECT city_id, coalesce(category, 'Unknown category') AS category, count(*) AS n
  FROM purchases GROUP BY ALL
), r AS (
  SELECT *, sum(n) OVER (PARTITION BY city_id) AS transactions,
         row_number() OVER (PARTITION BY city_id ORDER BY n DESC, category ASC) AS rn
  FROM pairs
)
SELECT city_id, CAST(transactions AS BIGINT) AS transactions, category AS dominant_category,
       n AS dominant_sales, round(n * 100.0 / transactions, 1) AS dominant_share_pct
FROM r WHERE rn = 1
