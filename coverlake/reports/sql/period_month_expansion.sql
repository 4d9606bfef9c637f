WITH {{full_export}}, {{silver_layer}}
SELECT thang_id, id, master_id, so_so_bhxh, ma_don_vi, muc_luong FROM period_month
