WITH {{delivered_files}}
SELECT delivery_id, value['ID'] AS id, value['MASTER_ID'] AS master_id, value['NLD_ID'] AS nld_id,
    value['TU_THANG'] AS tu_thang, value['DEN_THANG'] AS den_thang, value['MA_DON_VI'] AS ma_don_vi,
    value['TEN_DON_VI'] AS ten_don_vi, value['MUC_LUONG'] AS muc_luong,
    value['MUC_LUONG_PRE'] AS muc_luong_pre, value['GHI_CHU'] AS ghi_chu,
    value['MA_CHI_NHANH'] AS ma_chi_nhanh, value['CREATED_AT'] AS created_at
FROM cell
WHERE file_kind = 'detail'
