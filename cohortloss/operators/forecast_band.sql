WITH
{{_best_curve}},
plan_h AS (SELECT 'x' AS scen, vintage_date, fico_band, loan_amount AS p, 60 AS h FROM origination_plan),
{{_band_rows}}
SELECT vintage_date, fico_band, seasoning_month, report_date, principal, rate, balance, loss, cum_loss,
       CASE WHEN principal <> 0 THEN cum_loss / principal END AS cgco
FROM band_rows
