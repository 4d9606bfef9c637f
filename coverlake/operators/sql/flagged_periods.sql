-- The relation cleaned: every detail row with cleaned values and the four flags, given valid_until.
tidied AS (
    SELECT * REPLACE (
        regexp_replace(trim(tu_thang, ' '), '\.0$', '') AS tu_thang,
        regexp_replace(trim(den_thang, ' '), '\.0$', '') AS den_thang,
        try_cast(
            regexp_extract(replace(trim(muc_luong, ' '), ',', ''), '^\d+(\.\d+)?$') AS DECIMAL(18, 2)
        ) AS muc_luong
    ), detail.muc_luong AS raw_muc_luong
    FROM detail
),
cleaned AS (
    SELECT tidied.*,
        regexp_full_match(tu_thang, '\d{4}(0[1-9]|1[0-2])')
            AND tu_thang BETWEEN '196001' AND last_month AS valid_tu_thang,
        regexp_full_match(den_thang, '\d{4}(0[1-9]|1[0-2])')
            AND den_thang BETWEEN '196001' AND last_month AS valid_den_thang,
        tu_thang <= den_thang AS valid_period_range,
        raw_muc_luong IS NULL OR muc_luong IS NOT NULL AS valid_muc_luong,
        (valid_tu_thang AND valid_den_thang AND valid_period_range) IS TRUE AS valid_months,
        valid_months AND valid_muc_luong AS is_valid
    FROM tidied, valid_until
)
