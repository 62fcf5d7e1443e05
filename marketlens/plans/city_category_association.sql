-- Chi-square and Cramér's V over every pair of a known city and a known category.
WITH p AS (
  SELECT city_id, category FROM purchases WHERE city_id <> -1 AND category <> ''
), pairs AS (SELECT city_id, category, count(*) AS observed FROM p GROUP BY ALL
), c AS (SELECT city_id, count(*) AS n FROM p GROUP BY ALL
), k AS (SELECT category, count(*) AS n FROM p GROUP BY ALL
), s AS (
  SELECT (SELECT count(*) FROM c) AS cities, (SELECT count(*) FROM k) AS categories, (SELECT count(*) FROM p) AS transactions
), chi AS (
  SELECT sum((coalesce(observed, 0) - expected) ** 2 / expected) AS value
  FROM (
    SELECT o.observed, CAST(c.n AS DOUBLE) * k.n / s.transactions AS expected
    FROM c CROSS JOIN k CROSS JOIN s LEFT JOIN pairs o ON o.city_id = c.city_id AND o.category = k.category
  )
)
SELECT cities, categories, transactions,
       CASE WHEN least(cities, categories) >= 2 THEN value ELSE 0 END AS chi_square,
       CASE WHEN least(cities, categories) >= 2
            THEN sqrt(value / (CAST(transactions AS DOUBLE) * (least(cities, categories) - 1))) END AS cramers_v
FROM s CROSS JOIN chi
