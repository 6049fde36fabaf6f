WITH
{{_clean_panel}},
{{_best_curve}},
last_row AS (
  SELECT * FROM clean_panel QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY seasoning_month DESC) = 1
),
opened AS (
  SELECT loan_id, fico_band, seasoning_month AS t, coalesce(term, 120) AS n,
         coalesce(outstanding_balance, greatest(0, loan_amount * (1 - seasoning_month / coalesce(term, 120)))) AS b
  FROM last_row WHERE report_date = DATE '2024-12-01' AND charge_off_flag = 0
),
pts AS (
  SELECT o.loan_id, o.b * (o.n - r.m) / (o.n - o.t) AS left_then, c.model, c.alpha, c.beta, c.gamma, CAST(r.m AS DOUBLE) AS x
  FROM opened o JOIN best_curve c ON c.fico_band = o.fico_band JOIN range(1, 1000) r(m) ON r.m > o.t AND r.m <= o.n AND r.m >= 6
),
lost AS (SELECT loan_id, sum(left_then * {{_curve_value}}) AS loss FROM pts GROUP BY loan_id),
per_band AS (
  SELECT o.fico_band, count(*) AS open_loans, sum(o.b) AS balance,
         CASE WHEN o.fico_band IN (SELECT fico_band FROM best_curve) THEN coalesce(sum(l.loss), 0) END AS loss
  FROM opened o LEFT JOIN lost l USING (loan_id) GROUP BY o.fico_band
)
SELECT scenario, fico_band, open_loans, balance, loss * factor AS expected_loss,
       CASE WHEN balance > 0 THEN loss * factor / balance END AS loss_rate
FROM per_band, stress_factors
