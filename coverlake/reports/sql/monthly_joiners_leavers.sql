WITH {{full_export}}, {{silver_layer}},
covered AS (
    SELECT day, lag(day) OVER career AS before, lead(day) OVER career AS after
    FROM (SELECT DISTINCT so_so_bhxh, day FROM period_month WHERE so_so_bhxh IS NOT NULL)
    WINDOW career AS (PARTITION BY so_so_bhxh ORDER BY day)
)
SELECT thang_id,
    (SELECT count(*) FROM covered c WHERE c.day = m.day) AS participants,
    (SELECT count(*) FROM covered c WHERE c.day = m.day AND before IS NULL) AS newcomers,
    (SELECT count(*) FROM covered c WHERE c.day = m.day AND before < c.day - INTERVAL 1 MONTH)
        AS returners,
    (
        SELECT count(*) FROM covered c
        WHERE c.day + INTERVAL 1 MONTH = m.day AND after IS DISTINCT FROM c.day + INTERVAL 1 MONTH
    ) AS leavers
FROM calendar m
