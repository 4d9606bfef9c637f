WITH {{full_export}}, {{silver_layer}}
SELECT * FROM report
