WITH accepted AS (
    SELECT min(delivery_id) AS delivery_id
    FROM csv_deliveries JOIN ({{delivery_bronze_gates}}) USING (delivery_id)
    WHERE status = 'SUCCESS'
    GROUP BY master_csv, detail_csv
),
master AS (FROM ({{delivery_master_records}}) SEMI JOIN accepted USING (delivery_id)),
detail AS (FROM ({{delivery_detail_union}}) SEMI JOIN accepted USING (delivery_id)),
{{silver_layer}}
SELECT * FROM report
