WITH raw AS ({{aligned_raw_slots}})
{{feature_rows}}
