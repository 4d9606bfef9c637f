WITH {{full_export}}, {{silver_layer}}
SELECT id, so_so_bhxh,
    (SELECT count(DISTINCT d.id) FROM detail d WHERE d.master_id = v.id) AS listed_periods,
    if(id IN (SELECT master_id FROM detail), 'ALL_QUARANTINED', 'NO_DETAIL') AS cause,
    (
        SELECT first(o.id ORDER BY o.stored_at DESC NULLS LAST, o.id DESC)
        FROM version o
        WHERE o.so_so_bhxh IS NOT DISTINCT FROM v.so_so_bhxh
            AND o.id != v.id
            AND o.id IN (SELECT master_id FROM detail)
    ) AS fallback_id
FROM current_version v
WHERE id NOT IN (SELECT master_id FROM period)
