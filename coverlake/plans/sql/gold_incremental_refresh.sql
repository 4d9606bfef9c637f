WITH earlier AS ({{gold_monthly_report}}),
later AS (WITH {{updated_export}}, {{silver_layer}} FROM report)
SELECT thang_id, later.* EXCLUDE thang_id,
    CASE
        WHEN earlier.thang_id IS NULL THEN 'added'
        WHEN later.thang_id IS NULL THEN 'removed'
        WHEN earlier IS NOT DISTINCT FROM later THEN 'unchanged'
        ELSE 'changed'
    END AS change_type,
    coalesce(later.so_nguoi_tham_gia, 0) - coalesce(earlier.so_nguoi_tham_gia, 0) AS people_change,
    coalesce(later.tong_quy_luong, 0) - coalesce(earlier.tong_quy_luong, 0) AS payroll_change
FROM earlier FULL JOIN later USING (thang_id)
