WITH
{{_clean_panel}},
{{_complete}},
defer_in AS (SELECT * FROM completed),
{{_defer}}
SELECT loan_id, seasoning_month, vintage_date, report_date, fico_score, loan_amount, charge_off_flag,
       charge_off_amount, outstanding_balance, is_filled,
       CAST((year(report_date) - year(vintage_date)) * 12 + month(report_date) - month(vintage_date) AS INTEGER) AS vintage_age_months,
       fico_band, risk_grade
FROM deferred
