WITH
{{_clean_panel}},
{{_cum_weibull}},
focus AS (
  SELECT DISTINCT CAST(date_trunc('quarter', vintage_date) AS DATE) AS vintage_quarter FROM clean_panel
  WHERE CAST(date_trunc('quarter', vintage_date) AS DATE) >= DATE '2019-12-01'
)
SELECT f.vintage_quarter, c.fico_band, c.v60 AS cgco_60 FROM focus f, cum_weibull c
