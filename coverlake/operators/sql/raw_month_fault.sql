(
    NOT regexp_full_match(tu_thang, '\d{4}(0[1-9]|1[0-2])')
    OR NOT regexp_full_match(den_thang, '\d{4}(0[1-9]|1[0-2])')
    OR tu_thang > den_thang
)
