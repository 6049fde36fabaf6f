WITH
{{_clean_panel}},
defer_in AS (SELECT *, false AS is_filled FROM clean_panel),
{{_defer}}
SELECT loan_id, seasoning_month, vintage_date, report_date, fico_score, loan_amount, charge_off_flag,
       charge_off_amount, outstanding_balance
FROM deferred
