WITH {{full_export}}, {{silver_layer}}
SELECT * EXCLUDE report_year FROM ({{employer_months}})
