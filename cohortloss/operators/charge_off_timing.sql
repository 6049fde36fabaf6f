WITH
{{_clean_panel}},
{{_first_defaults}}
SELECT fico_band, seasoning_month, count(*) AS charge_off_count,
       (SELECT avg(f2.seasoning_month) FROM first_defaults f2 WHERE f2.fico_band = f.fico_band) AS mean_charge_off_month
FROM first_defaults f GROUP BY fico_band, seasoning_month
