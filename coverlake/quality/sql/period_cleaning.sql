WITH {{full_export}}, {{cleaned_periods}}
SELECT id, tu_thang, den_thang, valid_tu_thang, valid_den_thang, valid_period_range FROM cleaned
