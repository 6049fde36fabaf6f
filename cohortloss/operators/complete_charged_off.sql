WITH
{{_clean_panel}},
{{_complete}}
SELECT loan_id, seasoning_month, vintage_date, report_date, fico_score, loan_amount, charge_off_flag,
       charge_off_amount, outstanding_balance, is_filled
FROM completed
