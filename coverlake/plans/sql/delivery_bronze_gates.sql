WITH {{delivered_files}},
masters AS ({{delivery_master_records}}),
details AS ({{delivery_detail_union}}),
verdict AS (
    SELECT delivery_id, len(m.data) AS master_rows, len(d.data) AS detail_rows, CASE
        WHEN master_csv IS NULL OR detail_csv IS NULL THEN 'MISSING_FILE'
        WHEN len(m.missing) + len(d.missing) > 0 THEN 'MISSING_COLUMNS'
        WHEN m.is_malformed OR d.is_malformed THEN 'MALFORMED'
        WHEN master_rows != expected_master_rows THEN 'MASTER_ROWS'
        WHEN detail_rows != expected_detail_rows THEN 'DETAIL_ROWS'
        WHEN delivery_id IN (
            SELECT p.delivery_id
            FROM details p LEFT JOIN masters v ON v.delivery_id = p.delivery_id AND v.id = p.master_id
            WHERE v.id IS NULL OR v.nld_id != p.nld_id
        ) THEN 'INVALID_DETAIL'
        WHEN delivery_id IN (SELECT delivery_id FROM details WHERE {{raw_month_fault}})
            THEN 'INVALID_MONTH'
        ELSE 'SUCCESS'
    END AS status
    FROM csv_deliveries
    LEFT JOIN (FROM file WHERE file_kind = 'master') m USING (delivery_id)
    LEFT JOIN (FROM file WHERE file_kind = 'detail') d USING (delivery_id)
)
SELECT delivery_id, status,
    if(status IN ('MISSING_FILE', 'MISSING_COLUMNS', 'MALFORMED'), NULL, COLUMNS('.*_rows')) AS "\0"
FROM verdict
