WITH
{{_clean_panel}},
{{_first_rows}}
SELECT (SELECT count(*) FROM clean_panel) AS row_count,
       (SELECT count(DISTINCT loan_id) FROM clean_panel) AS loan_count,
       (SELECT count(DISTINCT vintage_date) FROM clean_panel) AS vintage_count,
       (SELECT min(vintage_date) FROM clean_panel) AS min_vintage,
       (SELECT max(vintage_date) FROM clean_panel) AS max_vintage,
       (SELECT sum(loan_amount) FROM first_rows) AS total_principal,
       (SELECT avg(charge_off_flag) FROM clean_panel) AS mean_charge_off_flag,
       (SELECT avg(fico_score) FROM clean_panel) AS mean_fico_score
