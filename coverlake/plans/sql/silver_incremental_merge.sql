WITH {{updated_export}}, {{silver_layer}}
SELECT id, master_id, nld_id, so_so_bhxh, ma_don_vi, tu_thang, den_thang, muc_luong FROM period
