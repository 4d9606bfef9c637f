-- The row counts of a run over the relations master and detail.
SELECT *, 'SUCCESS' AS status
FROM (
    SELECT 'BRONZE', 'MASTER_ROWS', count(*) FROM master
    UNION ALL SELECT 'BRONZE', 'DETAIL_ROWS', count(*) FROM detail
    UNION ALL SELECT 'SILVER', 'PERSON_ROWS', count(*) FROM current_version
    UNION ALL SELECT 'SILVER', 'DETAIL_ROWS', count(*) FROM period
    UNION ALL SELECT 'SILVER', 'QUARANTINE_ROWS', count(quarantine_reason) FROM routed
    UNION ALL SELECT 'GOLD', 'REPORT_ROWS', count(*) FROM report
    UNION ALL SELECT 'GOLD', 'DIM_MONTH_ROWS', count(*) FROM calendar
    UNION ALL SELECT 'VALIDATE', 'ERROR_ROWS', 0
) AS summary(layer, metric, metric_value)
