WITH
{{_clean_panel}}
SELECT * FROM clean_panel
