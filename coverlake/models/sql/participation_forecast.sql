WITH observed AS (FROM ({{employer_month_report}}) WHERE thang_id BETWEEN '202210' AND '202509'),
timeline AS (
    SELECT ma_don_vi, step, strftime(DATE '2022-09-01' + to_months(step::INT), '%Y%m') AS thang_id
    FROM (SELECT DISTINCT ma_don_vi, unnest(range(1, 49)) AS step FROM observed)
    WHERE ma_don_vi IS NOT NULL
),
line AS (
    SELECT ma_don_vi, regr_slope(coalesce(so_nguoi_tham_gia, 0), step) AS rise,
        regr_intercept(coalesce(so_nguoi_tham_gia, 0), step) AS base
    FROM timeline LEFT JOIN observed USING (ma_don_vi, thang_id)
    WHERE step <= 36
    GROUP BY ma_don_vi
)
SELECT ma_don_vi, thang_id, round(greatest(base + rise * step, 0), 4) AS forecast,
    round(rise, 4) + 0.0 AS slope
FROM timeline JOIN line USING (ma_don_vi)
WHERE step > 36
