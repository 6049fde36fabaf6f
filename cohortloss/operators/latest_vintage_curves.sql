WITH
{{_clean_panel}},
{{_triangle}},
newest AS (
  SELECT fico_band, max(vintage_date) AS vintage_date FROM triangle
  WHERE vintage_date >= DATE '2020-01-01' GROUP BY fico_band
)
SELECT t.fico_band, t.vintage_date, t.seasoning_month, t.cgco
FROM triangle t JOIN newest n ON t.fico_band = n.fico_band AND t.vintage_date = n.vintage_date
