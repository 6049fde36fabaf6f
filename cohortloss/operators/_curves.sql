curves AS (
  SELECT segment, vintage, mob, avg(cum_loss) AS cum_loss, avg(loan_volume) AS loan_volume
  FROM (SELECT DISTINCT * FROM loss_curves WHERE cum_loss IS NOT NULL)
  GROUP BY segment, vintage, mob
)
