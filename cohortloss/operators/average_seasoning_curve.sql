WITH
{{_clean_panel}},
{{_triangle}},
{{_aggregate}}
SELECT fico_band, seasoning_month, count(charge_off_rate) AS vintage_count, avg(charge_off_rate) AS mean_rate
FROM triangle GROUP BY fico_band, seasoning_month
UNION ALL
SELECT 'aggregate', seasoning_month, count(charge_off_rate), avg(charge_off_rate)
FROM aggregate GROUP BY seasoning_month
