book_src AS (
  SELECT LOAN_ID AS loan_id, VINTAGE_DATE AS vintage_date, LOAN_AMOUNT AS loan_amount,
         MAX_REPORT_DATE AS max_report_date, CHARGE_OFF_DATE AS charge_off_date,
         CHARGE_OFF_AMOUNT AS charge_off_amount, FICO_SCORE AS fico_score, TERM AS term, DTI AS dti,
         PRODUCT AS product
  FROM loan_book
  WHERE LOAN_AMOUNT IS NOT NULL AND NOT isnan(LOAN_AMOUNT) AND LOAN_AMOUNT > 0
),
book AS (
  SELECT loan_id, vintage_date, loan_amount, max_report_date, charge_off_date, charge_off_amount,
         fico_score, term, dti, product
  FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY max_report_date DESC NULLS LAST,
              vintage_date DESC NULLS LAST, loan_amount DESC NULLS LAST, charge_off_date DESC NULLS LAST,
              charge_off_amount DESC NULLS LAST, fico_score DESC NULLS LAST, term DESC NULLS LAST,
              dti DESC NULLS LAST, product DESC NULLS LAST) AS rn
    FROM book_src
  ) WHERE rn = 1
)
