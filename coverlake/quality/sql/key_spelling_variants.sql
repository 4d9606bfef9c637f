WITH counted(column_name, spelling, row_count) AS (
    SELECT 'so_so_bhxh', so_so_bhxh, count(*) FROM raw_master GROUP BY so_so_bhxh
    UNION ALL
    SELECT 'ma_don_vi', ma_don_vi, count(*) FROM raw_detail GROUP BY ma_don_vi
)
SELECT column_name, spelling,
    first(spelling) OVER (
        PARTITION BY column_name, upper(regexp_replace(trim(spelling, ' '), '\.0$', ''))
        ORDER BY row_count DESC, spelling
    ) AS usual_spelling,
    row_count
FROM counted
QUALIFY spelling != usual_spelling
