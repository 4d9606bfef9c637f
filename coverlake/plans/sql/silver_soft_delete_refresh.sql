WITH earlier AS (WITH {{full_export}}, {{silver_layer}} {{silver_rows}}),
later AS (WITH {{updated_export}}, {{silver_layer}} {{silver_rows}})
SELECT *, false AS is_deleted, NULL::TIMESTAMP AS deleted_at FROM later
UNION ALL
SELECT *, true, TIMESTAMP '2026-11-01 00:00:00' FROM earlier ANTI JOIN later USING (dataset, id)
