count(DISTINCT so_so_bhxh) AS so_nguoi_tham_gia,
count(DISTINCT ma_don_vi) AS so_don_vi,
coalesce(sum(muc_luong), 0) AS tong_quy_luong,
{{mean_salary}} AS luong_binh_quan,
count(DISTINCT so_so_bhxh) FILTER (muc_luong = 0) AS so_nguoi_luong_0
