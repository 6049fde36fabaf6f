WITH
{{_clean_panel}},
{{_triangle}},
own AS (SELECT loan_id, vintage_date, fico_band FROM clean_panel QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY seasoning_month) = 1),
paid AS (
  SELECT vintage_date, fico_band, greatest(0, 12 * (year(posted_date) - year(vintage_date)) + month(posted_date) - month(vintage_date)) AS seasoning_month, sum(amount) AS recovery
  FROM recoveries JOIN own USING (loan_id) WHERE amount IS NOT NULL AND NOT isnan(amount) GROUP BY ALL
),
cells AS (
  SELECT vintage_date, fico_band, CAST(seasoning_month AS INTEGER) AS seasoning_month, coalesce(total_charge_off, 0) AS c, coalesce(recovery, 0) AS r
  FROM triangle FULL JOIN paid USING (vintage_date, fico_band, seasoning_month)
),
initial AS (SELECT vintage_date, fico_band, any_value(initial_principal) AS p FROM triangle GROUP BY ALL),
run AS (SELECT *, sum(c) OVER w AS cc, sum(c - r) OVER w AS cn FROM cells
        WINDOW w AS (PARTITION BY vintage_date, fico_band ORDER BY seasoning_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT vintage_date, fico_band, seasoning_month, round(c, 2) AS charge_off, round(r, 2) AS recovery, round(c - r, 2) AS net_charge_off,
       round(cc, 2) AS cumulative_charge_off, round(cn, 2) AS cumulative_net, CASE WHEN p > 0 THEN cc / p END AS cgco, CASE WHEN p > 0 THEN cn / p END AS net_cgco
FROM run JOIN initial USING (vintage_date, fico_band)
