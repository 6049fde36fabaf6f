WITH
{{_clean_panel}},
{{_triangle}}
SELECT fico_band, month(vintage_date) AS origination_month, count(*) AS vintage_count,
       avg(charge_off_rate) AS mean_rate_12
FROM triangle WHERE seasoning_month = 12 AND charge_off_rate IS NOT NULL
GROUP BY fico_band, month(vintage_date)
