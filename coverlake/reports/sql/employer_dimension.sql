WITH {{full_export}}, {{silver_layer}},
named AS (
    SELECT *, trim(ten_don_vi, ' ') AS trimmed,
        if(upper(trimmed) IN ('', 'NULL', 'N/A'), NULL, trimmed) AS name
    FROM period
    WHERE ma_don_vi IS NOT NULL
)
SELECT ma_don_vi, first(name ORDER BY tu_thang DESC, id DESC) FILTER (name IS NOT NULL) AS ten_don_vi,
    count(DISTINCT name) AS name_variants, min(tu_thang) AS first_month, max(den_thang) AS last_month,
    count(DISTINCT so_so_bhxh) AS people, count(DISTINCT id) AS periods
FROM named
GROUP BY ma_don_vi
