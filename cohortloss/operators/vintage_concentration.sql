WITH
{{_best_curve}},
plan_h AS (SELECT 'x' AS scen, vintage_date, fico_band, loan_amount AS p, 60 AS h FROM origination_plan),
{{_band_rows}},
per AS (SELECT vintage_date, sum(loss) AS l FROM band_rows GROUP BY vintage_date)
SELECT count(*) AS vintage_count, sum(l) AS total_loss,
       CASE WHEN sum(l) > 0 THEN sum(l * l) / (sum(l) * sum(l)) END AS hhi
FROM per
