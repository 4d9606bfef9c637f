WITH {{full_export}}, {{silver_layer}},
archived AS (
    SELECT DISTINCT id AS version_id, strftime(stored_at, '%Y%m') AS archive_month
    FROM version ANTI JOIN current_version USING (id)
    WHERE stored_at < TIMESTAMP '2026-07-01 00:00:00'
),
stored AS (
    SELECT 'bronze_master' AS dataset, id, id AS version_id FROM master
    UNION ALL SELECT 'bronze_detail', id, master_id FROM detail
    UNION ALL SELECT 'quarantine', id, master_id FROM routed WHERE quarantine_reason IS NOT NULL
)
SELECT dataset, id, if(archive_month IS NULL, 'lake', 'archive') AS stored_in, archive_month,
    count(*) AS row_count
FROM stored LEFT JOIN archived USING (version_id)
GROUP BY ALL
