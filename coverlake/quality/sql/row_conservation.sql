WITH {{full_export}}, {{silver_layer}},
judged AS (
    SELECT master_id, CASE
        WHEN quarantine_reason IS DISTINCT FROM 'MASTER_NOT_CURRENT'
            THEN coalesce(quarantine_reason, 'SILVER')
        WHEN master_id IN (SELECT id FROM master) THEN 'OLD_VERSION'
        ELSE 'ORPHAN'
    END AS outcome
    FROM routed
)
SELECT outcome, count(master_id) AS detail_rows, count(DISTINCT master_id) AS master_ids,
    detail_rows / (SELECT nullif(count(*), 0) FROM detail) AS row_share
FROM unnest(['SILVER', 'OLD_VERSION', 'ORPHAN', 'NLD_ID_MISMATCH', 'INVALID_VALUE']) AS outcomes(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
