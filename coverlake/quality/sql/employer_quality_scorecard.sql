WITH {{full_export}}, {{versions}}, {{cleaned_periods}}
SELECT ma_don_vi, count(*) AS periods,
    count(*) FILTER (d.nld_id != v.nld_id) AS wrong_worker,
    count(*) FILTER ((valid_tu_thang AND valid_den_thang) IS NOT TRUE) AS bad_month,
    count(*) FILTER (valid_tu_thang AND valid_den_thang AND tu_thang > den_thang) AS reversed_range,
    count(*) FILTER (NOT valid_muc_luong) AS bad_salary,
    count(*) FILTER (d.nld_id != v.nld_id OR NOT is_valid) AS rejected,
    rejected / periods AS reject_rate
FROM cleaned d JOIN current_version v ON v.id = d.master_id
GROUP BY ma_don_vi
