-- The findings on the relations stored_master, stored_detail and stored_report.
SELECT if(error_rows = 0, 'SUCCESS', 'FAILED') AS status, *, (
    SELECT count(*)
    FROM stored_detail d SEMI JOIN stored_master m ON m.id = d.master_id AND m.nld_id != d.nld_id
) AS nld_id_mismatch
FROM (
    SELECT *, duplicate_people + orphan_detail + invalid_period + duplicate_month AS error_rows
    FROM (
        SELECT
            (SELECT count(*) FROM stored_master) AS master_rows,
            (SELECT count(*) FROM stored_detail) AS detail_rows,
            (SELECT count(*) FROM stored_report) AS report_rows,
            (SELECT count(*) FROM (SELECT 1 FROM stored_master GROUP BY so_so_bhxh HAVING count(*) > 1))
                AS duplicate_people,
            (SELECT count(*) FROM stored_detail d ANTI JOIN stored_master m ON m.id = d.master_id)
                AS orphan_detail,
            (SELECT count(*) FROM stored_detail WHERE tu_thang > den_thang) AS invalid_period,
            (SELECT count(*) FROM (SELECT 1 FROM stored_report GROUP BY thang_id HAVING count(*) > 1))
                AS duplicate_month
    )
)
