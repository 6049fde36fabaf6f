WITH
{{_clean_panel}}
SELECT fico_band, count(*) AS n, avg(charge_off_amount) AS mean, quantile_cont(charge_off_amount, 0.5) AS median,
       stddev_samp(charge_off_amount) AS stddev, min(charge_off_amount) AS min, max(charge_off_amount) AS max
FROM clean_panel WHERE charge_off_amount > 0 GROUP BY fico_band
