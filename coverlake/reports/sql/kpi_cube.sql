WITH {{full_export}}, {{silver_layer}}
SELECT ['year_employer', 'year', 'employer', 'total'][grouping(report_year, ma_don_vi) + 1] AS grain,
    report_year, ma_don_vi, {{five_measures}}
FROM period_month
GROUP BY CUBE (report_year, ma_don_vi)
HAVING count(*) > 0
