WITH
{{_clean_panel}},
{{_triangle}}
SELECT vintage_date, seasoning_month, count(cgco) AS band_count, avg(cgco) AS mean_cgco
FROM triangle
WHERE seasoning_month BETWEEN 6 AND 96 AND seasoning_month % 6 = 0
GROUP BY vintage_date, seasoning_month
