WITH {{full_export}}, {{silver_layer}},
insured AS (
    SELECT so_so_bhxh, count(DISTINCT thang_id)::INT AS months
    FROM period_month
    WHERE try_cast(regexp_extract(trim(is_bhxh, ' '), '^-?\d+(\.\d+)?$') AS DECIMAL(1, 0)) = 1
    GROUP BY so_so_bhxh
),
stated AS (
    SELECT so_so_bhxh, id, try_cast(
        regexp_extract(trim(COLUMNS('^(nam|thang)_tg_bhxh$'), ' '), '^-?\d+(\.\d+)?$') AS DECIMAL(5, 0)
    )::INT AS "\0"
    FROM current_version
    WHERE so_so_bhxh IS NOT NULL
)
SELECT so_so_bhxh, id, 12 * nam_tg_bhxh + thang_tg_bhxh AS stated_months,
    coalesce(months, 0) AS counted_months, stated_months - counted_months AS month_difference
FROM stated LEFT JOIN insured USING (so_so_bhxh)
WHERE month_difference IS DISTINCT FROM 0
