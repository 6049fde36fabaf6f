WITH
{{_curves}},
d AS (
  SELECT segment, vintage, mob, cum_loss,
         count(*) OVER (PARTITION BY segment, vintage) AS n,
         last_value(cum_loss) OVER (PARTITION BY segment, vintage ORDER BY mob
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS terminal,
         CAST(row_number() OVER (PARTITION BY segment, vintage ORDER BY mob) AS INTEGER) AS position
  FROM curves
)
SELECT segment, vintage, position, mob, terminal,
       CASE WHEN terminal > 0 THEN cum_loss / terminal ELSE 0.0 END AS shape
FROM d WHERE n >= 12
