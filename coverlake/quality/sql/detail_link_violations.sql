SELECT d.id, master_id, d.nld_id, m.nld_id AS master_nld_id, so_so_bhxh,
    if(m.id IS NULL, 'NO_MASTER', 'NLD_ID_MISMATCH') AS violation
FROM raw_detail d LEFT JOIN (SELECT DISTINCT * FROM raw_master) m ON m.id = d.master_id
WHERE m.id IS NULL OR m.nld_id != d.nld_id
