-- Installment profit for margins 0.20/0.25/0.30 and default rates 0.10/0.229, unpaid share 0.5.
WITH s AS (
  SELECT CASE WHEN installments > 1 THEN 'With Installments' ELSE 'Without Installments' END AS installment_type,
         sum(purchase_amount) AS total_revenue
  FROM purchases GROUP BY 1
), g AS (
  SELECT m.margin, r.default_rate, s.installment_type, s.total_revenue,
         CAST(s.total_revenue AS DOUBLE) * m.margin AS gross_profit
  FROM s, (VALUES (0.20), (0.25), (0.30)) m(margin), (VALUES (0.10), (0.229)) r(default_rate)
), l AS (
  SELECT *, CASE WHEN installment_type = 'With Installments'
                 THEN gross_profit * default_rate * 0.5 ELSE 0.0 END AS default_loss FROM g
)
SELECT CAST(margin AS DOUBLE) AS margin, CAST(default_rate AS DOUBLE) AS default_rate, installment_type,
       total_revenue, gross_profit, default_loss, gross_profit - default_loss AS net_profit,
       round((gross_profit - default_loss) / NULLIF(CAST(total_revenue AS DOUBLE), 0) * 100, 1) AS profit_margin_pct
FROM l
