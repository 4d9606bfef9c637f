WITH {{full_export}}, {{silver_layer}}
SELECT id, so_so_bhxh, ma_don_vi, tu_thang, lag(muc_luong) OVER posting AS old_salary,
    muc_luong AS new_salary, new_salary / old_salary AS salary_ratio,
    date_diff('month', lag(first_day) OVER posting, first_day)::INT AS months_apart
FROM (SELECT DISTINCT id, so_so_bhxh, ma_don_vi, tu_thang, den_thang, first_day, muc_luong FROM period)
WHERE so_so_bhxh IS NOT NULL AND ma_don_vi IS NOT NULL AND muc_luong > 0
WINDOW posting AS (PARTITION BY so_so_bhxh, ma_don_vi ORDER BY tu_thang, den_thang, id)
QUALIFY old_salary != new_salary
