WITH {{full_export}}, {{silver_layer}},
share AS (
    SELECT thang_id, so_so_bhxh, muc_luong, unnest(['bhxh', 'bhyt', 'bhtn']) AS fund,
        unnest([is_bhxh, is_bhyt, is_bhtn]) AS flag, unnest([tyle_bhxh, tyle_bhyt, tyle_bhtn]) AS rate
    FROM period_month
),
priced AS (
    SELECT *, muc_luong::DECIMAL(24, 2) * 0.01
        * try_cast(regexp_extract(trim(rate, ' '), '^-?\d+(\.\d+)?$') AS DECIMAL(10, 4)) AS due
    FROM share
    WHERE try_cast(regexp_extract(trim(flag, ' '), '^-?\d+(\.\d+)?$') AS DECIMAL(1, 0)) = 1
)
SELECT thang_id, fund, count(DISTINCT so_so_bhxh) AS people,
    round(coalesce(sum(due), 0), 2) AS amount_due, count(*) - count(due) AS unpriced_periods
FROM priced
GROUP BY thang_id, fund
