WITH stripped AS (
    SELECT id, trim(
        COLUMNS('^(ma_don_vi|ten_don_vi|chuc_danh_cv|noi_lam_viec|noi_dung|ghi_chu)$'), ' '
    ) AS "\0"
    FROM raw_detail
)
SELECT id,
    CASE WHEN upper(COLUMNS('.*_.*')) NOT IN ('', 'NULL', 'N/A') THEN COLUMNS('.*_.*') END AS "\0",
    len([
        text FOR text IN [ma_don_vi, ten_don_vi, chuc_danh_cv, noi_lam_viec, noi_dung, ghi_chu]
        IF upper(text) IN ('', 'NULL', 'N/A')
    ])::INT AS nulled_values
FROM stripped
