-- The relations routed, period, period_month, calendar and report, given current_version and cleaned.
routed AS (
    SELECT d.*, v.so_so_bhxh, CASE
        WHEN v.id IS NULL THEN 'MASTER_NOT_CURRENT'
        WHEN v.nld_id IS DISTINCT FROM d.nld_id THEN 'NLD_ID_MISMATCH'
        WHEN NOT is_valid THEN 'INVALID_VALUE'
    END AS quarantine_reason
    FROM cleaned d LEFT JOIN current_version v ON v.id = d.master_id
),
period AS MATERIALIZED (
    SELECT *,
        try_strptime(tu_thang, '%Y%m') AS first_day, try_strptime(den_thang, '%Y%m') AS last_day
    FROM routed
    WHERE quarantine_reason IS NULL
),
calendar AS (
    SELECT day, strftime(day, '%Y%m') AS thang_id, year(day)::INT AS report_year
    FROM (SELECT unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 MONTH)) FROM period)
        AS months(day)
),
period_month AS (FROM period JOIN calendar ON thang_id BETWEEN tu_thang AND den_thang),
report AS (SELECT thang_id, {{five_measures}} FROM period_month GROUP BY thang_id)
