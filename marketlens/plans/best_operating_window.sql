-- For each length 1..24, the wrapping block of consecutive hours with most revenue.
WITH h AS (SELECT hour(purchase_date) AS hour, sum(purchase_amount) AS revenue FROM purchases GROUP BY 1),
d AS (SELECT g.hour, coalesce(h.revenue, 0) AS revenue FROM range(24) g(hour) LEFT JOIN h ON h.hour = g.hour),
t AS (SELECT CAST(sum(purchase_amount) AS DOUBLE) AS total FROM purchases),
b AS (
  SELECT l.len AS hours, s.start AS open_hour, sum(d.revenue) AS revenue
  FROM range(1, 25) l(len), range(24) s(start), range(24) i(off), d
  WHERE i.off < l.len AND d.hour = (s.start + i.off) % 24
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY hours ORDER BY revenue DESC, open_hour ASC) AS rn FROM b
)
SELECT CAST(hours AS INTEGER) AS hours, CAST(open_hour AS INTEGER) AS open_hour,
       CAST(CASE WHEN open_hour + hours > 24 THEN open_hour + hours - 24 ELSE open_hour + hours END AS INTEGER) AS close_hour,
       revenue, CAST(revenue AS DOUBLE) / NULLIF(t.total, 0) * 100 AS share_pct,
       CAST(revenue AS DOUBLE) / hours AS revenue_per_hour
FROM r, t WHERE rn = 1
