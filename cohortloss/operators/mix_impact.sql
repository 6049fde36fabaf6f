WITH
{{_best_curve}},
{{_allocate}},
plan_src AS (SELECT scenario AS scen, vintage_date, fico_band, loan_amount FROM allocated WHERE num_loans > 0),
{{_portfolio}},
per AS (SELECT scen AS scenario, sum(loss) AS total_loss, max(rate) AS peak_rate FROM portfolio GROUP BY scen),
principal AS (SELECT scen AS scenario, sum(p) AS p FROM plan_h GROUP BY scen)
SELECT per.scenario, total_loss, peak_rate,
       CASE WHEN principal.p > 0 THEN total_loss / principal.p END AS lifetime_loss_rate,
       total_loss - (SELECT max(total_loss) FROM per WHERE scenario = 'prime_tilt') AS loss_vs_prime_tilt
FROM per LEFT JOIN principal ON per.scenario = principal.scenario
