WITH
{{_clean_panel}},
{{_triangle}}
SELECT vintage_date, fico_band, seasoning_month, report_date, risk_grade, loan_count,
       total_principal, total_balance, total_charge_off, charge_off_rate,
       cumulative_charge_off, cgco, avg_loan_size
FROM triangle
