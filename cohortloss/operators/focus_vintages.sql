WITH
{{_clean_panel}}
SELECT CAST(date_trunc('quarter', vintage_date) AS DATE) AS vintage_quarter, count(DISTINCT loan_id) AS loan_count
FROM clean_panel
WHERE CAST(date_trunc('quarter', vintage_date) AS DATE) >= DATE '2019-12-01'
GROUP BY 1
