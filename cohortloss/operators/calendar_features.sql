WITH
{{_clean_panel}}
SELECT loan_id, seasoning_month,
       year(vintage_date) AS vintage_year, month(vintage_date) AS vintage_month,
       year(report_date) AS report_year, month(report_date) AS report_month,
       (year(report_date) - year(vintage_date)) * 12 + (month(report_date) - month(vintage_date)) AS vintage_age_months
FROM clean_panel
