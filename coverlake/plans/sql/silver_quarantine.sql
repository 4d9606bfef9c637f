WITH {{full_export}}, {{silver_layer}}
SELECT id, master_id, nld_id, tu_thang, den_thang, muc_luong, raw_muc_luong, valid_tu_thang,
    valid_den_thang, valid_period_range, valid_muc_luong, quarantine_reason, 'QUARANTINE' AS layer
FROM routed
WHERE quarantine_reason IS NOT NULL
