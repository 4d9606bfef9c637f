WITH {{delivered_files}}
SELECT delivery_id, value['ID'] AS id, value['NLD_ID'] AS nld_id, value['SO_SO_BHXH'] AS so_so_bhxh,
    value['DD_MA_DON_VI'] AS dd_ma_don_vi, value['RAW_RESPONSE'] AS raw_response,
    value['CREATED_AT'] AS created_at
FROM cell
WHERE file_kind = 'master'
