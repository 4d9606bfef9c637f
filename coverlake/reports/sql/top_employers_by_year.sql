WITH payroll AS (
    SELECT *, sum(tong_quy_luong) OVER (PARTITION BY report_year) AS of_year
    FROM ({{kpi_cube}})
    WHERE grain = 'year_employer'
)
SELECT report_year,
    (row_number() OVER (PARTITION BY report_year ORDER BY tong_quy_luong DESC, ma_don_vi))::INT
        AS payroll_rank,
    ma_don_vi, tong_quy_luong, so_nguoi_tham_gia, tong_quy_luong / nullif(of_year, 0) AS payroll_share
FROM payroll
WHERE ma_don_vi IS NOT NULL
QUALIFY payroll_rank <= 10
