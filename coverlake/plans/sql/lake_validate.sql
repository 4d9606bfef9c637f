WITH {{full_export}}, {{silver_layer}},
stored_master AS (FROM current_version),
stored_detail AS (FROM period),
stored_report AS (FROM report)
{{validation_counts}}
