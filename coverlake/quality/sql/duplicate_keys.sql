WITH keyed(check_name, key_value, key_time, id) AS (
    SELECT 'person_time', so_so_bhxh, {{readable_time}} AS stored_at, id
    FROM raw_master
    WHERE stored_at IS NOT NULL
    UNION ALL SELECT 'person', so_so_bhxh, NULL, id FROM raw_master
    UNION ALL SELECT 'master_id', id::VARCHAR, NULL, id FROM raw_master
    UNION ALL SELECT 'detail_id', id::VARCHAR, NULL, id FROM raw_detail
)
SELECT check_name, key_value, key_time, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM keyed
GROUP BY ALL
HAVING row_count > 1
