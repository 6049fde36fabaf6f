WITH
{{_allocate}}
SELECT scenario, vintage_date, fico_band, weight, loan_amount, num_loans FROM allocated WHERE num_loans > 0
