stressed_raw AS (
  SELECT s.scenario, p.report_date, s.factor, p.balance, p.loss * s.factor AS loss
  FROM portfolio p, stress_factors s
),
stressed AS (
  SELECT scenario, report_date, factor, balance, loss,
         sum(loss) OVER (PARTITION BY scenario ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_loss,
         CASE WHEN balance > 0 THEN loss / balance END AS rate
  FROM stressed_raw
)
