WITH
{{_clean_panel}},
{{_triangle}},
m12 AS (SELECT * FROM triangle WHERE seasoning_month = 12 AND charge_off_rate IS NOT NULL),
seas AS (SELECT fico_band, month(vintage_date) AS om, avg(charge_off_rate) AS r FROM m12 GROUP BY 1, 2),
seas_norm AS (SELECT fico_band, avg(r) AS band_mean FROM seas GROUP BY 1),
trend AS (SELECT fico_band, year(vintage_date) AS oy, avg(charge_off_rate) AS r FROM m12 GROUP BY 1, 2),
cells AS (SELECT DISTINCT vintage_date, fico_band FROM origination_plan),
f AS (
  SELECT c.vintage_date, c.fico_band,
         CASE WHEN s.r IS NOT NULL AND n.band_mean > 0 THEN s.r / n.band_mean ELSE 1.0 END AS monthly_factor,
         CASE WHEN t.r IS NOT NULL AND
                   (SELECT avg(t2.r) FROM trend t2 WHERE t2.fico_band = c.fico_band AND t2.oy >= year(c.vintage_date) - 3) > 0
              THEN t.r / (SELECT avg(t2.r) FROM trend t2 WHERE t2.fico_band = c.fico_band AND t2.oy >= year(c.vintage_date) - 3)
              ELSE 1.0 END AS trend_factor
  FROM cells c
  LEFT JOIN seas s ON s.fico_band = c.fico_band AND s.om = month(c.vintage_date)
  LEFT JOIN seas_norm n ON n.fico_band = c.fico_band
  LEFT JOIN trend t ON t.fico_band = c.fico_band AND t.oy = year(c.vintage_date)
)
SELECT vintage_date, fico_band, monthly_factor, trend_factor,
       least(2.0, greatest(0.5, monthly_factor * trend_factor)) AS adjustment
FROM f
