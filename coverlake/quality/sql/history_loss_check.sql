WITH {{full_export}}, {{silver_layer}}, {{sound_periods}},
lost(so_so_bhxh, day) AS (
    SELECT so_so_bhxh, unnest(
        generate_series(strptime(tu_thang, '%Y%m'), strptime(den_thang, '%Y%m'), INTERVAL 1 MONTH)
    )
    FROM sound
    EXCEPT
    SELECT so_so_bhxh, day FROM period_month
)
SELECT so_so_bhxh, id AS current_id, count(*)::INT AS lost_months,
    strftime(min(day), '%Y%m') AS first_lost, strftime(max(day), '%Y%m') AS last_lost
FROM lost JOIN current_version USING (so_so_bhxh)
GROUP BY so_so_bhxh, id
