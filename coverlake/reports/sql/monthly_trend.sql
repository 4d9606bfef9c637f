WITH {{full_export}}, {{silver_layer}},
series AS (
    SELECT day, thang_id, coalesce(so_nguoi_tham_gia, 0) AS so_nguoi_tham_gia,
        coalesce(tong_quy_luong, 0) AS tong_quy_luong
    FROM calendar LEFT JOIN report USING (thang_id)
)
SELECT * EXCLUDE day,
    so_nguoi_tham_gia - lag(so_nguoi_tham_gia) OVER (ORDER BY day) AS people_change,
    tong_quy_luong / nullif(lag(tong_quy_luong, 12) OVER (ORDER BY day), 0) AS payroll_year_ratio,
    (
        SELECT count(DISTINCT so_so_bhxh)
        FROM period
        WHERE first_day <= day AND last_day >= day - INTERVAL 11 MONTH
    ) AS people_12_months
FROM series
