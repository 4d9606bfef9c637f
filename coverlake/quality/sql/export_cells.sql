-- The relation cell: every value of both tables as text, with the id of its row.
cell AS (
    SELECT 'raw_master' AS table_name, *
    FROM (SELECT id AS row_id, COLUMNS(*)::VARCHAR FROM raw_master)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
    UNION ALL
    SELECT 'raw_detail', *
    FROM (SELECT id AS row_id, COLUMNS(*)::VARCHAR FROM raw_detail)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
)
