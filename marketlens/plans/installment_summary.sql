-- Installment share of rows, net profit they add, and default loss share of gross profit.
WITH s AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE installments > 1) AS inst,
         CAST(coalesce(sum(purchase_amount) FILTER (WHERE installments > 1), 0) AS DOUBLE) AS revenue
  FROM purchases
), g AS (SELECT *, revenue * 0.25 AS gross FROM s),
l AS (SELECT *, gross * 0.229 * 0.5 AS loss FROM g)
SELECT round(inst * 100.0 / NULLIF(n, 0), 1) AS installment_share_pct, gross - loss AS added_net_profit,
       round(loss / NULLIF(gross, 0) * 100, 2) AS loss_share_pct, (gross - loss) > 0 AS accept
FROM l
