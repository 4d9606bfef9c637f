WITH {{full_export}}, {{versions}}
SELECT id, so_so_bhxh, nld_id, (row_number() OVER in_time)::INT AS version_no, stored_at AS valid_from,
    lead(stored_at) OVER in_time AS valid_to, lag(id) OVER in_time AS previous_id,
    id IN (SELECT id FROM current_version) AS is_current
FROM version
WINDOW in_time AS (PARTITION BY so_so_bhxh ORDER BY stored_at NULLS FIRST, id)
