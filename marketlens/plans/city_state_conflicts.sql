-- Cities naming two or more states, with the main state and the rows naming others.
WITH pairs AS (
  SELECT city_id, state_id, count(*) AS n FROM purchases
  WHERE city_id IS NOT NULL AND state_id IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, count(*) OVER (PARTITION BY city_id) AS states, sum(n) OVER (PARTITION BY city_id) AS total,
         row_number() OVER (PARTITION BY city_id ORDER BY n DESC, state_id ASC) AS rn
  FROM pairs
)
SELECT city_id, states, state_id AS main_state, n AS main_state_rows,
       CAST(total - n AS BIGINT) AS conflicting_rows
FROM r WHERE rn = 1 AND states >= 2
