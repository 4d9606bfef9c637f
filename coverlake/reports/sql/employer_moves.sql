WITH {{full_export}}, {{silver_layer}},
step AS (
    SELECT *, lag(ma_don_vi) OVER career AS from_employer, lag(last_day) OVER career AS left_on
    FROM (SELECT DISTINCT id, so_so_bhxh, ma_don_vi, first_day, last_day FROM period)
    WHERE so_so_bhxh IS NOT NULL AND ma_don_vi IS NOT NULL
    WINDOW career AS (PARTITION BY so_so_bhxh ORDER BY first_day, last_day, id)
)
SELECT from_employer, ma_don_vi AS to_employer, count(*) AS moves, count(DISTINCT so_so_bhxh) AS people,
    count(*) FILTER (first_day >= left_on + INTERVAL 2 MONTH) AS moves_after_gap
FROM step
WHERE from_employer != ma_don_vi
GROUP BY ALL
