WITH
{{_clean_panel}},
{{_triangle}},
s AS (
  SELECT fico_band, count(*) AS n, sum(CAST(seasoning_month AS DOUBLE)) AS sx, sum(cgco) AS sy,
         sum(CAST(seasoning_month AS DOUBLE) * seasoning_month) AS sxx, sum(seasoning_month * cgco) AS sxy,
         sum(cgco * cgco) AS syy
  FROM triangle WHERE seasoning_month >= 6 AND cgco IS NOT NULL
  GROUP BY fico_band HAVING count(DISTINCT seasoning_month) >= 2
),
u AS (
  SELECT *, (n * sxy - sx * sy) / (n * sxx - sx * sx) AS a0 FROM s
),
c AS (
  SELECT fico_band, n, sx, sy, sxx, sxy, syy, a, b, k FROM (
    SELECT *, a0 AS a, (sy - a0 * sx) / n AS b, 0 AS k FROM u
    UNION ALL SELECT *, -1.0, least(1.0, greatest(-1.0, (sy + sx) / n)), 1 FROM u
    UNION ALL SELECT *, 1.0, least(1.0, greatest(-1.0, (sy - sx) / n)), 2 FROM u
    UNION ALL SELECT *, least(1.0, greatest(-1.0, (sxy + sx) / sxx)), -1.0, 3 FROM u
    UNION ALL SELECT *, least(1.0, greatest(-1.0, (sxy - sx) / sxx)), 1.0, 4 FROM u
  )
),
e AS (
  SELECT *, syy - 2 * a * sxy - 2 * b * sy + a * a * sxx + 2 * a * b * sx + n * b * b AS sse
  FROM c WHERE k > 0 OR (a BETWEEN -1 AND 1 AND b BETWEEN -1 AND 1)
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY fico_band ORDER BY sse, k) AS rn FROM e
)
SELECT fico_band, a AS slope, b AS intercept, CAST(n AS INTEGER) AS n_points,
       CASE WHEN syy - sy * sy / n > 0 THEN 1 - greatest(sse, 0.0) / (syy - sy * sy / n) ELSE 0.0 END AS r_squared,
       sqrt(greatest(sse, 0.0) / n) AS rmse
FROM best WHERE rn = 1
