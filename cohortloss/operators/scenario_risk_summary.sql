WITH
{{_best_curve}},
plan_src AS (SELECT 'x' AS scen, vintage_date, fico_band, loan_amount FROM origination_plan),
{{_portfolio}},
{{_stressed}},
principal AS (
  SELECT sum(loan_amount) AS p FROM origination_plan
  WHERE (year(DATE '2029-12-01') - year(vintage_date)) * 12 + month(DATE '2029-12-01') - month(vintage_date) >= 0
)
SELECT scenario, sum(loss) AS total_loss, max(rate) AS peak_rate,
       CASE WHEN max(principal.p) > 0 THEN sum(loss) / max(principal.p) END AS lifetime_loss_rate,
       stddev_samp(rate) AS volatility
FROM stressed, principal GROUP BY scenario
