WITH {{full_export}}, {{silver_layer}}
SELECT report_year, {{five_measures}}, count(DISTINCT thang_id || so_so_bhxh) AS person_months
FROM period_month
GROUP BY report_year
