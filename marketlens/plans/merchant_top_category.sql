-- Each merchant id's most frequent filled category, its rows and the number of categories.
WITH pairs AS (
  SELECT merchant_id, coalesce(category, 'Unknown category') AS category, count(*) AS n
  FROM purchases GROUP BY ALL
), r AS (
  SELECT *, sum(n) OVER (PARTITION BY merchant_id) AS transactions,
         count(*) OVER (PARTITION BY merchant_id) AS category_count,
         row_number() OVER (PARTITION BY merchant_id ORDER BY n DESC, category ASC) AS rn
  FROM pairs
)
SELECT merchant_id, CAST(transactions AS BIGINT) AS transactions, category AS top_category,
       n AS top_category_sales, category_count
FROM r WHERE rn = 1
