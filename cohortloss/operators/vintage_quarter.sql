WITH
{{_clean_panel}}
SELECT vintage_date, CAST(date_trunc('quarter', vintage_date) AS DATE) AS vintage_quarter,
       count(DISTINCT loan_id) AS loan_count
FROM clean_panel GROUP BY vintage_date
