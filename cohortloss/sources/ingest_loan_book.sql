WITH
{{_resolved_book}}
SELECT loan_id, vintage_date, loan_amount, max_report_date, charge_off_date, charge_off_amount,
       fico_score, term, dti, product
FROM book
