-- Revenue of each candidate window in each non-null city, ranked by revenue per open hour.
WITH hw AS (
  SELECT w.window_name, g.hour, count(*) OVER (PARTITION BY w.window_name) AS hours
  FROM hour_windows w, range(24) g(hour)
  WHERE CASE WHEN w.open_hour < w.close_hour THEN g.hour >= w.open_hour AND g.hour < w.close_hour
             ELSE g.hour >= w.open_hour OR g.hour < w.close_hour END
), ch AS (
  SELECT city_id, hour(purchase_date) AS hour, sum(purchase_amount) AS revenue
  FROM purchases WHERE city_id IS NOT NULL GROUP BY ALL
), ct AS (SELECT city_id, sum(revenue) AS city_revenue FROM ch GROUP BY city_id),
cw AS (
  SELECT ct.city_id, hw.window_name, hw.hours, ct.city_revenue, coalesce(sum(ch.revenue), 0) AS revenue
  FROM ct CROSS JOIN hw LEFT JOIN ch ON ch.city_id = ct.city_id AND ch.hour = hw.hour
  GROUP BY 1, 2, 3, 4
)
SELECT city_id, window_name, revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(city_revenue AS DOUBLE), 0) * 100 AS share_pct,
       CAST(revenue AS DOUBLE) / hours AS revenue_per_hour,
       CAST(row_number() OVER (PARTITION BY city_id ORDER BY CAST(revenue AS DOUBLE) / hours DESC, window_name) AS INTEGER) AS rank
FROM cw
