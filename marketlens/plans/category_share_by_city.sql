-- Rows per category A, B, C and other, with shares, per non-null city.
SELECT city_id,
       count(*) FILTER (WHERE category = 'A') AS a_transactions,
       count(*) FILTER (WHERE category = 'B') AS b_transactions,
       count(*) FILTER (WHERE category = 'C') AS c_transactions,
       count(*) - count(*) FILTER (WHERE category IN ('A', 'B', 'C')) AS other_transactions,
       round(count(*) FILTER (WHERE category = 'A') * 100.0 / count(*), 1) AS a_share_pct,
       round(count(*) FILTER (WHERE category = 'B') * 100.0 / count(*), 1) AS b_share_pct,
       round(count(*) FILTER (WHERE category = 'C') * 100.0 / count(*), 1) AS c_share_pct
FROM purchases WHERE city_id IS NOT NULL GROUP BY city_id
