WITH {{full_export}}, {{versions}}, {{cleaned_periods}}, {{sound_periods}},
step AS (
    SELECT id AS version_id, previous_id FROM ({{person_version_history}}) WHERE previous_id IS NOT NULL
),
listed AS (
    FROM sound
    QUALIFY row_number() OVER (PARTITION BY master_id, tu_thang, ma_don_vi ORDER BY id DESC) = 1
),
earlier AS (FROM step JOIN listed ON master_id = previous_id),
later AS (FROM step JOIN listed ON master_id = version_id)
SELECT coalesce(n.version_id, o.version_id) AS master_id,
    coalesce(n.tu_thang, o.tu_thang) AS tu_thang,
    coalesce(n.ma_don_vi, o.ma_don_vi) AS ma_don_vi,
    coalesce(n.so_so_bhxh, o.so_so_bhxh) AS so_so_bhxh,
    coalesce(n.previous_id, o.previous_id) AS previous_id,
    CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    o.den_thang AS old_den_thang, n.den_thang AS new_den_thang,
    o.muc_luong AS old_muc_luong, n.muc_luong AS new_muc_luong
FROM earlier o FULL JOIN later n
    ON n.version_id = o.version_id
    AND n.tu_thang = o.tu_thang
    AND n.ma_don_vi IS NOT DISTINCT FROM o.ma_don_vi
WHERE n.den_thang IS DISTINCT FROM o.den_thang OR n.muc_luong IS DISTINCT FROM o.muc_luong
