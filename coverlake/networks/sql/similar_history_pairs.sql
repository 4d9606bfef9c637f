WITH {{full_export}}, {{silver_layer}},
history AS (
    SELECT *, count(*) OVER (PARTITION BY so_so_bhxh) AS size
    FROM (SELECT DISTINCT so_so_bhxh, ma_don_vi, tu_thang, den_thang FROM period)
    QUALIFY size >= 3
)
SELECT a.so_so_bhxh AS person_a, b.so_so_bhxh AS person_b, count(*)::INT AS shared_periods,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM history a JOIN history b USING (tu_thang, den_thang)
WHERE a.so_so_bhxh < b.so_so_bhxh AND a.ma_don_vi IS NOT DISTINCT FROM b.ma_don_vi
GROUP BY person_a, person_b, a.size, b.size
HAVING similarity >= 0.6
