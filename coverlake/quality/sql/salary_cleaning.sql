WITH {{full_export}}, {{cleaned_periods}}
SELECT id, raw_muc_luong, muc_luong, valid_muc_luong FROM cleaned
