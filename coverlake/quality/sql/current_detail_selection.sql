WITH {{full_export}}, {{versions}}
SELECT d.id, master_id, d.nld_id, so_so_bhxh, ma_don_vi, tu_thang, den_thang, muc_luong, d.created_at
FROM detail d JOIN current_version v ON v.id = d.master_id
