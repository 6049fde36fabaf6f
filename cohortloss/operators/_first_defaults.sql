first_defaults AS (
  SELECT loan_id, min(seasoning_month) AS seasoning_month,
         arg_min_null(fico_band, seasoning_month) AS fico_band
  FROM clean_panel WHERE charge_off_flag = 1 GROUP BY loan_id
)
