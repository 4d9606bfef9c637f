WITH gate(gate_no, gate, observed, expected) AS (
    SELECT 1, 'MASTER_ROWS', count(*), 142857::BIGINT FROM raw_master
    UNION ALL
    SELECT 2, 'DETAIL_ROWS', count(*), 1000000 FROM raw_detail
    UNION ALL
    SELECT 3, 'INVALID_DETAIL', count(*), 0
    FROM raw_detail d ANTI JOIN raw_master m ON m.id = d.master_id AND m.nld_id = d.nld_id
    UNION ALL
    SELECT 4, 'INVALID_MONTH', count(*), 0 FROM raw_detail WHERE {{raw_month_fault}}
)
SELECT *, observed = expected AS passed,
    gate_no IS NOT DISTINCT FROM (SELECT min(gate_no) FROM gate WHERE observed != expected) AS stops_load
FROM gate
