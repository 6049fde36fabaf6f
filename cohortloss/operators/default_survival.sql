WITH
{{_resolved_book}},
ended AS (
  SELECT CASE WHEN fico_score < 600 THEN '<600' WHEN fico_score < 650 THEN '600-649' WHEN fico_score < 700 THEN '650-699'
              WHEN fico_score < 750 THEN '700-749' WHEN fico_score < 800 THEN '750-799' WHEN fico_score >= 800 THEN '800+' END AS fico_band,
         charge_off_date IS NOT NULL AS lost, coalesce(charge_off_date, max_report_date) AS stop, vintage_date FROM book
),
indexed AS (SELECT *, greatest(0, (year(stop) - year(vintage_date)) * 12 + month(stop) - month(vintage_date)) AS m FROM ended),
risk AS (
  SELECT a.fico_band, a.m, count(*) AS at_risk, any_value(a.defaults) AS defaults
  FROM (SELECT fico_band, m, count(*) AS defaults FROM indexed WHERE lost GROUP BY ALL) a
  JOIN indexed b ON a.fico_band IS NOT DISTINCT FROM b.fico_band AND b.m >= a.m GROUP BY a.fico_band, a.m
)
SELECT fico_band, CAST(m AS INTEGER) AS month, at_risk, defaults, defaults / at_risk AS hazard,
       product(1 - defaults / at_risk) OVER (PARTITION BY fico_band ORDER BY m) AS survival
FROM risk
