SELECT * EXCLUDE so_don_vi
FROM (
    SELECT thang_id, ma_don_vi, report_year, {{five_measures}}
    FROM period_month
    GROUP BY thang_id, ma_don_vi, report_year
)
