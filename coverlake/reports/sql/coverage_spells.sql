WITH {{full_export}}, {{silver_layer}},
numbered AS (
    SELECT so_so_bhxh, id, day,
        day - to_months((dense_rank() OVER (PARTITION BY so_so_bhxh ORDER BY day))::INT) AS run
    FROM period_month
    WHERE so_so_bhxh IS NOT NULL
)
SELECT so_so_bhxh, (row_number() OVER career)::INT AS spell_no,
    strftime(min(day), '%Y%m') AS tu_thang, strftime(max(day), '%Y%m') AS den_thang,
    count(DISTINCT day)::INT AS spell_months, count(DISTINCT id) AS periods,
    date_diff('month', lag(max(day)) OVER career, min(day))::INT - 1 AS gap_before
FROM numbered
GROUP BY so_so_bhxh, run
WINDOW career AS (PARTITION BY so_so_bhxh ORDER BY run)
