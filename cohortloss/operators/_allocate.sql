vt AS (SELECT vintage_date, sum(loan_amount) AS amount, sum(num_loans) AS loans FROM origination_plan GROUP BY vintage_date),
allocated AS (
  SELECT scenario, vintage_date, fico_band, weight, amount * weight AS loan_amount,
         CAST(floor(loans * weight) AS BIGINT) AS num_loans
  FROM band_mixes, vt
)
