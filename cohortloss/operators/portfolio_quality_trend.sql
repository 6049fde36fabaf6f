WITH
{{_clean_panel}},
{{_first_rows}},
cells AS (
  SELECT vintage_date,
         sum(CASE WHEN risk_grade IS NOT NULL THEN loan_amount END) AS graded_principal,
         sum(CASE WHEN risk_grade IS NOT NULL THEN risk_grade * loan_amount END) AS weighted
  FROM first_rows GROUP BY vintage_date
)
SELECT vintage_date, graded_principal,
       CASE WHEN graded_principal > 0 THEN weighted / graded_principal END AS avg_risk_grade
FROM cells
