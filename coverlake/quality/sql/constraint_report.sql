SELECT 'raw_master' AS table_name, 'PRIMARY_KEY' AS rule, 'id' AS column_name,
    count(id) - count(DISTINCT id) AS bad_rows
FROM raw_master
UNION ALL
SELECT 'raw_detail', 'PRIMARY_KEY', 'id', count(id) - count(DISTINCT id) FROM raw_detail
UNION ALL
SELECT 'raw_master', 'NOT_NULL', unnest(['id', 'nld_id', 'created_at']),
    count(*) - unnest([count(id), count(nld_id), count(created_at)])
FROM raw_master
UNION ALL
SELECT 'raw_detail', 'NOT_NULL', unnest(['id', 'master_id', 'nld_id', 'created_at']),
    count(*) - unnest([count(id), count(master_id), count(nld_id), count(created_at)])
FROM raw_detail
UNION ALL
SELECT 'raw_detail', 'FOREIGN_KEY', 'master_id', count(*)
FROM raw_detail d ANTI JOIN raw_master m ON m.id = d.master_id
UNION ALL
SELECT 'raw_detail', 'SAME_AS_MASTER', 'nld_id', count(*)
FROM raw_detail d SEMI JOIN raw_master m ON m.id = d.master_id AND m.nld_id != d.nld_id
