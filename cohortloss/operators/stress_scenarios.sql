WITH
{{_best_curve}},
plan_src AS (SELECT 'x' AS scen, vintage_date, fico_band, loan_amount FROM origination_plan),
{{_portfolio}},
{{_stressed}}
SELECT scenario, report_date, factor, balance, loss, cum_loss, rate FROM stressed
