WITH {{full_export}}, {{silver_layer}},
stored(dataset, id, nld_id, layer) AS (
    SELECT 'bronze_master', id, nld_id, 'BRONZE' FROM master
    UNION ALL SELECT 'bronze_detail', id, nld_id, 'BRONZE' FROM detail
    UNION ALL SELECT 'silver_master', id, nld_id, 'SILVER' FROM current_version
    UNION ALL SELECT 'silver_detail', id, nld_id, 'SILVER' FROM period
    UNION ALL
    SELECT 'quarantine_detail', id, nld_id, 'QUARANTINE' FROM routed WHERE quarantine_reason IS NOT NULL
)
SELECT * FROM (SELECT DISTINCT *, count(*) OVER (PARTITION BY dataset) AS dataset_rows FROM stored)
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY sha256(id::VARCHAR)) <= 5
