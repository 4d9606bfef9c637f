WITH {{updated_export}},
action AS (
    SELECT 'master' AS dataset, id, nld_id, created_at, so_so_bhxh, CASE
        WHEN id NOT IN (SELECT id FROM next_master) THEN 'kept'
        WHEN id NOT IN (SELECT id FROM raw_master) THEN 'inserted'
        WHEN id IN (SELECT id FROM (FROM raw_master INTERSECT FROM next_master)) THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
    FROM master
    UNION ALL BY NAME
    SELECT 'detail' AS dataset, id, nld_id, created_at, master_id, tu_thang, den_thang, muc_luong, CASE
        WHEN id NOT IN (SELECT id FROM next_detail) THEN 'kept'
        WHEN id NOT IN (SELECT id FROM raw_detail) THEN 'inserted'
        WHEN id IN (SELECT id FROM (FROM raw_detail INTERSECT FROM next_detail)) THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
    FROM detail
)
SELECT * EXCLUDE merge_action, merge_action FROM action
