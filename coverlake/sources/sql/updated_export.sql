-- The relations master and detail: the full export with the next one merged in by id.
master AS (FROM raw_master ANTI JOIN next_master USING (id) UNION ALL FROM next_master),
detail AS (FROM raw_detail ANTI JOIN next_detail USING (id) UNION ALL FROM next_detail)
