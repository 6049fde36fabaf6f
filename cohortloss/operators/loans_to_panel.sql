WITH
{{_resolved_book}},
b AS (
  SELECT *, (year(max_report_date) - year(vintage_date)) * 12 + month(max_report_date) - month(vintage_date) AS last,
         CASE WHEN charge_off_date IS NOT NULL THEN
           greatest(0, (year(charge_off_date) - year(vintage_date)) * 12 + month(charge_off_date) - month(vintage_date)) END AS k
  FROM book
),
g AS (SELECT *, unnest(generate_series(0, last)) AS m FROM b WHERE last >= 0)
SELECT loan_id, CAST(m AS INTEGER) AS seasoning_month, CAST(vintage_date + to_months(CAST(m AS INTEGER)) AS DATE) AS report_date,
       vintage_date, loan_amount,
       CASE WHEN k IS NOT NULL AND m >= k THEN 1 ELSE 0 END AS charge_off_flag,
       CASE WHEN k IS NOT NULL AND m = k THEN coalesce(charge_off_amount, 0.0) ELSE 0.0 END AS charge_off_amount,
       CASE WHEN k IS NOT NULL AND m >= k THEN 0.0
            ELSE greatest(0.0, loan_amount * (1 - m / CAST(term AS DOUBLE))) END AS outstanding_balance
FROM g
