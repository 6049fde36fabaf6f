early AS (
  SELECT vintage_date, fico_band,
         max(CASE WHEN seasoning_month = 6 THEN charge_off_rate END) AS rate_6,
         max(CASE WHEN seasoning_month = 12 THEN charge_off_rate END) AS rate_12,
         max(CASE WHEN seasoning_month = 18 THEN charge_off_rate END) AS rate_18,
         max(CASE WHEN seasoning_month = 6 THEN cgco END) AS cgco_6,
         max(CASE WHEN seasoning_month = 12 THEN cgco END) AS cgco_12,
         max(CASE WHEN seasoning_month = 18 THEN cgco END) AS cgco_18
  FROM triangle GROUP BY vintage_date, fico_band
)
