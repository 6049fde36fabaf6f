WITH
{{_clean_panel}},
{{_triangle}}
SELECT vintage_date, fico_band, max(seasoning_month) AS last_month,
       arg_max_null(cgco, seasoning_month) AS cgco
FROM triangle GROUP BY vintage_date, fico_band
