WITH {{full_export}}, {{silver_layer}}
SELECT thang_id, len(paid) AS salaries, paid[ceil(salaries * 10 / 100)::INT] AS p10,
    paid[ceil(salaries * 50 / 100)::INT] AS p50, paid[ceil(salaries * 90 / 100)::INT] AS p90
FROM (
    SELECT thang_id, list(muc_luong ORDER BY muc_luong) AS paid
    FROM period_month
    WHERE muc_luong > 0
    GROUP BY thang_id
)
