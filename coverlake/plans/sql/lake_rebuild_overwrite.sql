WITH master AS (FROM next_master), detail AS (FROM next_detail), {{silver_layer}}
SELECT thang_id, report.* EXCLUDE thang_id FROM calendar LEFT JOIN report USING (thang_id)
