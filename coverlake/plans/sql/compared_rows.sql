-- Every row of the five derived datasets, with its key and its compared values as JSON.
SELECT 'silver_master' AS dataset, id::VARCHAR AS row_key, to_json(compared) AS content
FROM (SELECT * EXCLUDE stored_at FROM current_version) AS compared
UNION ALL
SELECT 'silver_detail', id::VARCHAR, to_json(compared)
FROM (
    SELECT id, master_id, nld_id, so_so_bhxh, ma_don_vi, tu_thang, den_thang,
        muc_luong::VARCHAR AS muc_luong
    FROM period
) AS compared
UNION ALL
SELECT 'quarantine', id::VARCHAR, to_json(compared)
FROM (
    SELECT id, master_id, nld_id, tu_thang, den_thang, muc_luong::VARCHAR AS muc_luong,
        raw_muc_luong, valid_tu_thang, valid_den_thang, valid_period_range, valid_muc_luong,
        quarantine_reason
    FROM routed
    WHERE quarantine_reason IS NOT NULL
) AS compared
UNION ALL
SELECT 'gold_months', thang_id, to_json(compared)
FROM (SELECT thang_id FROM calendar) AS compared
UNION ALL
SELECT 'gold_report', thang_id, to_json(compared)
FROM (SELECT COLUMNS(*)::VARCHAR FROM report) AS compared
