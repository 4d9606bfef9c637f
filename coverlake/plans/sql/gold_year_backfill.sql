SELECT * FROM (WITH {{full_export}}, {{silver_layer}} {{employer_months}})
WHERE report_year NOT IN (2025, 2026)
UNION ALL
SELECT * FROM (WITH {{updated_export}}, {{silver_layer}} {{employer_months}})
WHERE report_year IN (2025, 2026)
