WITH
{{_clean_panel}}
SELECT loan_id, arg_min_null(vintage_date, seasoning_month) AS vintage_date,
       arg_min_null(loan_amount, seasoning_month) AS loan_amount,
       arg_min_null(fico_score, seasoning_month) AS fico_score,
       arg_min_null(term, seasoning_month) AS term,
       max(report_date) AS max_report_date,
       arg_min_null(report_date, CASE WHEN charge_off_flag = 1 THEN seasoning_month END) AS charge_off_date,
       sum(charge_off_amount) AS charge_off_amount
FROM clean_panel GROUP BY loan_id
