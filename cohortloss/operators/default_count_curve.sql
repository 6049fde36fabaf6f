WITH
{{_clean_panel}},
{{_first_defaults}},
new AS (SELECT fico_band, seasoning_month, count(*) AS new_defaults FROM first_defaults GROUP BY 1, 2),
months AS (SELECT fico_band, seasoning_month, count(DISTINCT loan_id) AS loans FROM clean_panel GROUP BY 1, 2),
j AS (
  SELECT m.fico_band, m.seasoning_month, coalesce(n.new_defaults, 0) AS new_defaults, m.loans
  FROM months m LEFT JOIN new n ON m.fico_band = n.fico_band AND m.seasoning_month = n.seasoning_month
),
r AS (
  SELECT fico_band, seasoning_month, CAST(new_defaults AS BIGINT) AS new_defaults,
         CAST(sum(new_defaults) OVER (PARTITION BY fico_band ORDER BY seasoning_month
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_defaults,
         first_value(loans) OVER (PARTITION BY fico_band ORDER BY seasoning_month
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS base_loans
  FROM j
)
SELECT fico_band, seasoning_month, new_defaults, cum_defaults, base_loans,
       CASE WHEN base_loans > 0 THEN cum_defaults / base_loans END AS default_rate_cum
FROM r
