WITH {{full_export}}, {{versions}}
SELECT * EXCLUDE stored_at, 'SILVER' AS layer FROM current_version
