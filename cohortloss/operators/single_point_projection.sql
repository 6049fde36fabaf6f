WITH
{{_clean_panel}},
{{_triangle}},
{{_cum_weibull}},
latest AS (
  SELECT vintage_date, fico_band, max(seasoning_month) AS t, arg_max_null(cgco, seasoning_month) AS observed
  FROM triangle GROUP BY vintage_date, fico_band
),
j AS (
  SELECT l.vintage_date, l.fico_band, l.t, l.observed, 1 - exp(-pow(l.t / c.beta, c.gamma)) AS cdf_t
  FROM latest l JOIN cum_weibull c ON l.fico_band = c.fico_band WHERE l.observed IS NOT NULL
)
SELECT vintage_date, fico_band, CAST(t AS INTEGER) AS t, observed, cdf_t,
       CASE WHEN cdf_t = 0 THEN 0.0 ELSE observed / cdf_t END AS ultimate
FROM j
