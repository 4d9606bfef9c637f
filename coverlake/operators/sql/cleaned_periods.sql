-- The relation cleaned, with the usual last valid month.
valid_until AS (SELECT '202612' AS last_month),
{{flagged_periods}}
