band_pts AS (
  SELECT scen, vintage_date, fico_band, p, h, model, alpha, beta, gamma,
         CAST(m AS INTEGER) AS seasoning_month, CAST(m AS DOUBLE) AS x
  FROM (
    SELECT pl.scen, pl.vintage_date, pl.fico_band, CAST(pl.p AS DOUBLE) AS p, pl.h,
           c.model, c.alpha, c.beta, c.gamma, unnest(generate_series(0, pl.h)) AS m
    FROM plan_h pl JOIN best_curve c ON pl.fico_band = c.fico_band
  )
),
band_vals AS (
  SELECT scen, vintage_date, fico_band, seasoning_month,
         CAST(vintage_date + to_months(seasoning_month) AS DATE) AS report_date,
         p AS principal,
         CASE WHEN seasoning_month < 6 THEN 0.0 ELSE {{_curve_value}} END AS rate,
         CASE WHEN h = 0 THEN p ELSE greatest(0.0, p * (1 - CAST(seasoning_month AS DOUBLE) / h)) END AS balance
  FROM band_pts
),
band_rows AS (
  SELECT *, sum(loss) OVER (PARTITION BY scen, vintage_date, fico_band ORDER BY seasoning_month
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_loss
  FROM (SELECT *, rate * balance AS loss FROM band_vals)
)
