WITH {{full_export}}, {{silver_layer}}
SELECT so_so_bhxh, min(tu_thang) AS first_month, max(den_thang) AS last_month,
    count(DISTINCT thang_id)::INT AS covered_months, count(DISTINCT id) AS periods,
    count(DISTINCT ma_don_vi) AS employers, {{mean_salary}} AS mean_salary,
    first(ma_don_vi ORDER BY den_thang DESC, tu_thang DESC, id DESC) AS last_employer,
    first(muc_luong ORDER BY den_thang DESC, tu_thang DESC, id DESC) AS last_salary
FROM (
    SELECT DISTINCT id, so_so_bhxh, ma_don_vi, tu_thang, den_thang, muc_luong, thang_id FROM period_month
)
WHERE so_so_bhxh IS NOT NULL
GROUP BY so_so_bhxh
