WITH
{{_clean_panel}}
SELECT loan_id,
       arg_min_null(vintage_date, seasoning_month) AS vintage_date,
       arg_min_null(fico_score, seasoning_month) AS fico_score,
       arg_min_null(fico_band, seasoning_month) AS fico_band,
       arg_min_null(loan_amount, seasoning_month) AS loan_amount,
       min(seasoning_month) AS first_month, max(seasoning_month) AS last_month,
       sum(charge_off_amount) AS total_charge_off,
       arg_max_null(outstanding_balance, seasoning_month) AS final_balance,
       CAST(max(CASE WHEN charge_off_flag = 1 THEN 1 ELSE 0 END) AS INTEGER) AS charged_off
FROM clean_panel GROUP BY loan_id
