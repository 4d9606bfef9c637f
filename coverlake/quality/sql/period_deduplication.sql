WITH {{full_export}}, {{silver_layer}}
SELECT id, master_id, nld_id, so_so_bhxh, ma_don_vi, tu_thang, den_thang, muc_luong,
    count(*) OVER same AS row_count
FROM period
WINDOW same AS (PARTITION BY master_id, ma_don_vi, tu_thang, den_thang, muc_luong)
QUALIFY row_number() OVER (same ORDER BY id DESC) = 1
