-- The relations master and detail: the full export.
master AS (FROM raw_master),
detail AS (FROM raw_detail)
