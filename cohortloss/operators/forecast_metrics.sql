WITH
{{_best_curve}},
plan_src AS (SELECT 'x' AS scen, vintage_date, fico_band, loan_amount FROM origination_plan),
{{_portfolio}},
{{_stressed}},
tot AS (
  SELECT scenario, sum(loss) AS total_loss, max(rate) AS peak_rate, avg(rate) AS mean_rate
  FROM stressed GROUP BY scenario
)
SELECT t.scenario, t.total_loss, t.peak_rate,
       (SELECT min(report_date) FROM stressed s WHERE s.scenario = t.scenario AND s.rate = t.peak_rate) AS peak_rate_date,
       t.mean_rate,
       CASE WHEN t.total_loss > 0 THEN
         (SELECT min(report_date) FROM stressed s WHERE s.scenario = t.scenario AND s.cum_loss >= t.total_loss / 2) END AS half_loss_date
FROM tot t
