WITH {{full_export}}, {{versions}}, {{cleaned_periods}},
current_then AS (
    SELECT as_of, id, nld_id, so_so_bhxh
    FROM unnest(['2026-01-01', '2026-04-01', '2026-07-01', '2026-10-01']::DATE[]) AS days(as_of)
    JOIN version ON stored_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, so_so_bhxh ORDER BY stored_at DESC, id DESC) = 1
),
period_month AS (
    SELECT as_of, so_so_bhxh, ma_don_vi, muc_luong, unnest(generate_series(
        try_strptime(tu_thang, '%Y%m'), try_strptime(den_thang, '%Y%m'), INTERVAL 1 MONTH
    )) AS day
    FROM cleaned d JOIN current_then v ON v.id = d.master_id AND v.nld_id = d.nld_id
    WHERE is_valid
)
SELECT as_of, strftime(day, '%Y%m') AS thang_id, {{five_measures}} FROM period_month GROUP BY as_of, day
