chg AS (
  SELECT segment, vintage, mob,
         abs((cum_loss - lag(cum_loss) OVER (PARTITION BY segment, vintage ORDER BY mob)) / (cum_loss + 1e-8)) AS change,
         row_number() OVER (PARTITION BY segment, vintage ORDER BY mob DESC) AS back
  FROM curves
),
maturity AS (
  SELECT segment, vintage, CAST(count(*) AS INTEGER) AS n_points,
         count(*) - 1 >= 3 AND coalesce(max(CASE WHEN back <= 3 THEN change END) < 0.005, false) AS mature
  FROM chg GROUP BY segment, vintage
)
