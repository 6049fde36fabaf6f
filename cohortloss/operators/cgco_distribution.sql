WITH
{{_clean_panel}},
{{_triangle}},
latest AS (
  SELECT vintage_date, fico_band, arg_max_null(cgco, seasoning_month) AS cgco
  FROM triangle GROUP BY vintage_date, fico_band
)
SELECT fico_band, count(cgco) AS n, avg(cgco) AS mean, stddev_samp(cgco) AS stddev, min(cgco) AS min,
       quantile_cont(cgco, 0.25) AS q1, quantile_cont(cgco, 0.5) AS median,
       quantile_cont(cgco, 0.75) AS q3, max(cgco) AS max
FROM latest WHERE cgco IS NOT NULL GROUP BY fico_band
