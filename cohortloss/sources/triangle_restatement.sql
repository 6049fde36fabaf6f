WITH
{{_clean_panel}},
{{_triangle}},
merged AS ({{upsert_panel_updates}}),
fresh AS (WITH clean_panel AS (SELECT * FROM merged), {{_triangle}} SELECT * FROM triangle),
win AS (
  SELECT * FROM panel_updates WHERE loan_id IN (SELECT loan_id FROM clean_panel)
  QUALIFY row_number() OVER (PARTITION BY loan_id, seasoning_month ORDER BY received_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1
),
touched AS (
  SELECT DISTINCT p.vintage_date, p.fico_band FROM win w JOIN clean_panel p USING (loan_id, seasoning_month) WHERE w.op IN ('upsert', 'delete')
  UNION
  SELECT DISTINCT m.vintage_date, m.fico_band FROM win w JOIN merged m USING (loan_id, seasoning_month) WHERE w.op = 'upsert'
)
SELECT vintage_date, fico_band, seasoning_month,
       CASE WHEN o.loan_count IS NULL THEN 'added' WHEN n.loan_count IS NULL THEN 'removed' ELSE 'kept' END AS change,
       o.loan_count AS old_loan_count, n.loan_count AS new_loan_count, o.total_charge_off AS old_total_charge_off,
       n.total_charge_off AS new_total_charge_off, o.cgco AS old_cgco, n.cgco AS new_cgco
FROM triangle o FULL JOIN fresh n USING (vintage_date, fico_band, seasoning_month)
WHERE (vintage_date, fico_band) IN (SELECT (vintage_date, fico_band) FROM touched)
