-- The relation sound: periods of known people that would be in Silver if their version were current.
sound AS MATERIALIZED (
    SELECT d.*, so_so_bhxh
    FROM cleaned d JOIN version v ON v.id = d.master_id AND v.nld_id = d.nld_id
    WHERE is_valid AND so_so_bhxh IS NOT NULL
)
