WITH earlier AS ({{silver_quarantine}}),
later AS (WITH {{updated_export}}, {{silver_layer}} FROM routed)
SELECT DISTINCT id, earlier.quarantine_reason AS old_reason,
    coalesce(later.quarantine_reason, 'RELEASED') AS outcome,
    id IN (SELECT id FROM next_detail) AS resent,
    if(later.quarantine_reason IS NULL, so_so_bhxh, NULL) AS so_so_bhxh
FROM earlier JOIN later USING (id)
