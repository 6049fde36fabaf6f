WITH
{{_clean_panel}},
{{_triangle}}
SELECT vintage_date, fico_band, seasoning_month,
       CASE WHEN initial_principal > 0 THEN total_charge_off / initial_principal END AS incremental_loss
FROM triangle
