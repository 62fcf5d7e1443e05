-- Profit with and without installments: margin 0.25, default rate 0.229, unpaid share 0.5.
WITH s AS (
  SELECT CASE WHEN installments > 1 THEN 'With Installments' ELSE 'Without Installments' END AS installment_type,
         count(*) AS transactions, sum(purchase_amount) AS total_revenue,
         CAST(sum(purchase_amount) AS DOUBLE) / NULLIF(count(purchase_amount), 0) AS avg_ticket
  FROM purchases GROUP BY 1
), g AS (
  SELECT *, CAST(total_revenue AS DOUBLE) * 0.25 AS gross_profit FROM s
), l AS (
  SELECT *, CASE WHEN installment_type = 'With Installments'
                 THEN gross_profit * 0.229 * 0.5 ELSE 0.0 END AS default_loss FROM g
)
SELECT installment_type, transactions, total_revenue, avg_ticket, gross_profit, default_loss,
       gross_profit - default_loss AS net_profit,
       round((gross_profit - default_loss) / NULLIF(CAST(total_revenue AS DOUBLE), 0) * 100, 1) AS profit_margin_pct
FROM l
