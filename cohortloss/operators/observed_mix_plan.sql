WITH
{{_clean_panel}},
{{_first_rows}},
per AS (SELECT fico_band, sum(loan_amount) AS p FROM first_rows GROUP BY fico_band),
raw AS (
  SELECT fico_band, CASE WHEN sum(p) OVER () > 0 THEN p / sum(p) OVER () ELSE 1.0 / count(*) OVER () END AS w
  FROM per
),
weights AS (SELECT fico_band, w / sum(w) OVER () AS weight FROM raw),
vt AS (SELECT vintage_date, sum(loan_amount) AS amount, sum(num_loans) AS loans FROM origination_plan GROUP BY vintage_date)
SELECT vintage_date, fico_band, weight, amount * weight AS loan_amount, CAST(floor(loans * weight) AS BIGINT) AS num_loans
FROM weights, vt WHERE floor(loans * weight) > 0
