WITH
{{_clean_panel}},
cells AS (SELECT fico_band, sum(charge_off_amount) AS total_charge_off FROM clean_panel GROUP BY fico_band),
shares AS (
  SELECT fico_band, total_charge_off,
         CASE WHEN sum(total_charge_off) OVER () > 0 THEN total_charge_off / sum(total_charge_off) OVER () END AS loss_share
  FROM cells
)
SELECT fico_band, total_charge_off, loss_share, sum(loss_share * loss_share) OVER () AS hhi FROM shares
