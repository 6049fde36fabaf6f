WITH
{{_clean_panel}},
{{_triangle}},
{{_aggregate}}
SELECT vintage_date, seasoning_month, loan_count, total_principal, total_balance, total_charge_off,
       charge_off_rate, cumulative_charge_off, cgco
FROM aggregate
