WITH
{{_clean_panel}},
{{_triangle}},
ends AS (
  SELECT vintage_date, fico_band, seasoning_month AS t, cgco, max(seasoning_month) OVER (PARTITION BY vintage_date) AS seen
  FROM triangle QUALIFY row_number() OVER (PARTITION BY vintage_date, fico_band ORDER BY seasoning_month DESC) = 1
),
ahead AS (
  SELECT vintage_date, r.m AS m, cgco + alpha * (exp(-pow(t / beta, gamma)) - exp(-pow(r.m / beta, gamma))) AS value
  FROM ends JOIN curve_library ON segment = fico_band AND model = 'weibull' AND target = 'cumulative' AND status = 'ok'
  JOIN range(6, 97, 6) r(m) ON r.m > seen WHERE cgco IS NOT NULL
)
SELECT vintage_date, seasoning_month, false AS is_forecast, count(cgco) AS band_count, avg(cgco) AS mean_cgco FROM triangle
WHERE seasoning_month BETWEEN 6 AND 96 AND seasoning_month % 6 = 0 GROUP BY vintage_date, seasoning_month
UNION ALL
SELECT vintage_date, CAST(m AS INTEGER), true, count(*), round(avg(value), 10) FROM ahead GROUP BY vintage_date, m
