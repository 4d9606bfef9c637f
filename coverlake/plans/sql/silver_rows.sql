-- One row per id of Silver master and of Silver detail.
SELECT 'master' AS dataset, id, nld_id, so_so_bhxh FROM current_version
UNION BY NAME
SELECT 'detail' AS dataset, id, nld_id, so_so_bhxh, master_id, tu_thang, den_thang, muc_luong
FROM period
