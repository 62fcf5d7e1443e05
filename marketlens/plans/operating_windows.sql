-- Revenue captured by each candidate window, its share, revenue per open hour and ranks.
WITH hw AS (
  SELECT w.window_name, w.open_hour, w.close_hour, g.hour
  FROM hour_windows w, range(24) g(hour)
  WHERE CASE WHEN w.open_hour < w.close_hour THEN g.hour >= w.open_hour AND g.hour < w.close_hour
             ELSE g.hour >= w.open_hour OR g.hour < w.close_hour END
), h AS (SELECT hour(purchase_date) AS hour, sum(purchase_amount) AS revenue FROM purchases GROUP BY 1),
t AS (SELECT CAST(sum(purchase_amount) AS DOUBLE) AS total FROM purchases),
w AS (
  SELECT hw.window_name, hw.open_hour, hw.close_hour, CAST(count(*) AS INTEGER) AS hours,
         coalesce(sum(h.revenue), 0) AS revenue
  FROM hw LEFT JOIN h ON h.hour = hw.hour GROUP BY 1, 2, 3
)
SELECT w.*, CAST(revenue AS DOUBLE) / NULLIF(t.total, 0) * 100 AS share_pct,
       CAST(revenue AS DOUBLE) / hours AS revenue_per_hour,
       CAST(row_number() OVER (ORDER BY revenue DESC, window_name) AS INTEGER) AS revenue_rank,
       CAST(row_number() OVER (ORDER BY CAST(revenue AS DOUBLE) / hours DESC, window_name) AS INTEGER) AS per_hour_rank
FROM w, t
