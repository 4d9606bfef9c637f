WITH {{full_export}}, {{versions}},
stated AS (
    SELECT dd_ma_don_vi, regexp_extract(trim(COLUMNS('.*_no_bhxh'), ' '), '^-?\d+(\.\d+)?$') AS "\0"
    FROM current_version
    WHERE so_so_bhxh IS NOT NULL AND dd_ma_don_vi IS NOT NULL
),
worker AS (
    SELECT dd_ma_don_vi, try_cast(dd_ty_le_no_bhxh AS DECIMAL(10, 4)) AS debt_ratio,
        12 * coalesce(try_cast(nam_no_bhxh AS DECIMAL(5, 0))::INT, 0)
            + coalesce(try_cast(thang_no_bhxh AS DECIMAL(5, 0))::INT, 0) AS owed
    FROM stated
)
SELECT dd_ma_don_vi, count(*) AS people, count(*) FILTER (owed > 0) AS people_owed,
    (sum(owed) FILTER (owed > 0))::BIGINT AS months_owed, max(owed) FILTER (owed > 0) AS max_months_owed,
    max(debt_ratio) FILTER (owed > 0) AS max_debt_ratio
FROM worker
GROUP BY dd_ma_don_vi
HAVING people_owed > 0
