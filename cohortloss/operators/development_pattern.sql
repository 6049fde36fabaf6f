WITH
{{_curves}},
{{_pattern}}
SELECT segment, mob, vintage_count, typical_cum_loss, increment, share FROM pattern
