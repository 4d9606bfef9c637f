SELECT id, tu_thang, den_thang,
    len([m FOR m IN [tu_thang, den_thang] IF NOT regexp_full_match(m, '\d{6}')]) > 0 AS bad_format,
    len([
        m FOR m IN [tu_thang, den_thang]
        IF regexp_full_match(m, '\d{6}') AND m[5:] NOT BETWEEN '01' AND '12'
    ]) > 0 AS bad_month,
    (tu_thang > den_thang) IS TRUE AS is_reversed
FROM raw_detail
WHERE bad_format OR bad_month OR is_reversed
