WITH
{{_resolved_book}},
ended AS (
  SELECT CASE WHEN fico_score < 600 THEN '<600' WHEN fico_score < 650 THEN '600-649' WHEN fico_score < 700 THEN '650-699'
              WHEN fico_score < 750 THEN '700-749' WHEN fico_score < 800 THEN '750-799' WHEN fico_score >= 800 THEN '800+' END AS fico_band,
         coalesce(charge_off_date, max_report_date) AS stop, vintage_date, charge_off_date IS NOT NULL AS lost, max_report_date < DATE '2024-12-01' AS early, term FROM book
),
indexed AS (SELECT *, greatest(0, (year(stop) - year(vintage_date)) * 12 + month(stop) - month(vintage_date)) AS m FROM ended),
counts AS (
  SELECT fico_band, m, count(*) AS n, count(*) FILTER (lost) AS defaults, count(*) FILTER (NOT lost AND early AND m < term) AS prepaid,
         count(*) FILTER (NOT lost AND early AND m >= term) AS matured FROM indexed GROUP BY ALL
),
risk AS (SELECT *, sum(n) OVER (PARTITION BY fico_band ORDER BY m DESC) AS at_risk FROM counts),
kept AS (SELECT *, product(1 - (defaults + prepaid + matured) / at_risk) OVER (PARTITION BY fico_band ORDER BY m) AS open_share FROM risk WHERE defaults + prepaid + matured > 0),
prior AS (SELECT *, lag(open_share, 1, 1.0) OVER (PARTITION BY fico_band ORDER BY m) AS b FROM kept)
SELECT fico_band, CAST(m AS INTEGER) AS month, CAST(at_risk AS BIGINT) AS at_risk, defaults, prepaid, matured, open_share,
       sum(defaults / at_risk * b) OVER w AS default_share, sum(prepaid / at_risk * b) OVER w AS prepaid_share, sum(matured / at_risk * b) OVER w AS matured_share
FROM prior WINDOW w AS (PARTITION BY fico_band ORDER BY m)
