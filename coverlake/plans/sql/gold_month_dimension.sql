WITH {{full_export}}, {{silver_layer}}
SELECT thang_id FROM calendar
