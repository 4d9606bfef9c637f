WITH {{full_export}},
live AS (
    SELECT *, count(*) AS copies FROM (WITH {{silver_layer}} {{compared_rows}}) GROUP BY ALL
),
trial AS (
    SELECT *, count(*) AS copies
    FROM (
        WITH valid_until AS (SELECT '202712' AS last_month),
        {{versions}}, {{flagged_periods}}, {{routed_periods}} {{compared_rows}}
    )
    GROUP BY ALL
),
pair AS (
    SELECT dataset, row_key, live.content AS old_values, trial.content AS new_values,
        coalesce(live.copies, 0) AS live_rows, coalesce(trial.copies, 0) AS trial_rows
    FROM live FULL JOIN trial USING (dataset, row_key)
)
SELECT dataset, row_key,
    CASE WHEN live_rows = 0 THEN 'added' WHEN trial_rows = 0 THEN 'removed' ELSE 'changed' END
        AS change_type,
    CASE WHEN change_type = 'changed' THEN array_to_string(list_sort([
        name FOR name IN json_keys(old_values)
        IF json_extract_string(old_values, name) IS DISTINCT FROM json_extract_string(new_values, name)
    ]), ', ') END AS changed_columns,
    live_rows, trial_rows
FROM pair
WHERE old_values IS DISTINCT FROM new_values
