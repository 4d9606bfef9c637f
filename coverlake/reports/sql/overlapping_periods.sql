WITH {{full_export}}, {{silver_layer}}
SELECT DISTINCT a.id AS id_a, b.id AS id_b, so_so_bhxh,
    greatest(a.tu_thang, b.tu_thang) AS overlap_from, least(a.den_thang, b.den_thang) AS overlap_to,
    date_diff('month', greatest(a.first_day, b.first_day), least(a.last_day, b.last_day))::INT + 1
        AS overlap_months,
    (a.ma_don_vi = b.ma_don_vi) IS TRUE AS same_employer
FROM period a JOIN period b USING (so_so_bhxh)
WHERE a.id < b.id AND overlap_from <= overlap_to
