WITH
{{_clean_panel}},
{{_triangle}},
newest AS (
  SELECT vintage_date, fico_band, seasoning_month AS last_month, cgco
  FROM triangle QUALIFY seasoning_month = max(seasoning_month) OVER (PARTITION BY vintage_date, fico_band)
),
peers AS (
  SELECT n.vintage_date, n.fico_band, n.last_month, n.cgco, count(p.cgco) AS peer_count, avg(p.cgco) AS peer_cgco
  FROM newest n LEFT JOIN triangle p
    ON p.fico_band = n.fico_band AND p.seasoning_month = n.last_month AND p.vintage_date < n.vintage_date
  GROUP BY n.vintage_date, n.fico_band, n.last_month, n.cgco
)
SELECT *, CASE WHEN peer_cgco > 0 THEN cgco / peer_cgco END AS relative_loss FROM peers
