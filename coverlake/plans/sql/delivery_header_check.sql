WITH {{delivered_files}},
declared(file_kind, known) AS (
    SELECT 'master', list(upper(column_name)) FROM (DESCRIBE raw_master)
    UNION ALL
    SELECT 'detail', list(upper(column_name)) FROM (DESCRIBE raw_detail)
)
SELECT delivery_id, file_kind, len(header)::INT AS column_count,
    coalesce(array_to_string(missing, ', '), '') AS missing_required,
    coalesce(
        array_to_string(list_sort([name FOR name IN header IF NOT list_contains(known, name)]), ', '), ''
    ) AS unknown_columns,
    len([name FOR name IN known IF NOT list_contains(header, name)])::INT AS absent_known
FROM file JOIN declared USING (file_kind)
