WITH
{{_clean_panel}},
{{_triangle}},
{{_aggregate}}
SELECT vintage_date, seasoning_month, charge_off_rate AS rate FROM aggregate
