WITH pts AS (
  SELECT segment, target, gamma AS k, beta AS s, CAST(m AS INTEGER) AS month, CAST(m AS DOUBLE) AS t
  FROM curve_library, range(0, 121) r(m) WHERE status = 'ok' AND model = 'weibull'
),
v AS (
  SELECT segment, target, month,
         CASE WHEN t > 0 THEN (k / s) * pow(t / s, k - 1) * exp(-pow(t / s, k))
              WHEN k > 1 THEN 0.0 WHEN k = 1 THEN 1 / s END AS density,
         1 - exp(-pow(t / s, k)) AS cdf
  FROM pts
)
SELECT segment, target, month, density, cdf, 1 - cdf AS survival,
       CASE WHEN 1 - cdf = 0 THEN 0.0 ELSE density / (1 - cdf) END AS hazard
FROM v
