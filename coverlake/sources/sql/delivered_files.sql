-- The relations file and record, and cell: a map from header name to value for each data record
-- of a well-formed file.
sent AS (
    SELECT delivery_id, 'master' AS file_kind, master_csv AS text FROM csv_deliveries
    UNION ALL
    SELECT delivery_id, 'detail', detail_csv FROM csv_deliveries
),
parsed AS (
    SELECT delivery_id, file_kind, [
        [
            if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1)
        ]
        FOR line IN regexp_extract_all(ltrim(text, chr(65279)), '(?:[^"\r\n]|"[^"]*")+')
    ] AS records
    FROM sent
    WHERE text IS NOT NULL
),
file AS (
    SELECT delivery_id, file_kind, records[2:] AS data, coalesce(records[1], []) AS header,
        len(list_distinct([len(fields) FOR fields IN records])) > 1 AS is_malformed,
        if(
            file_kind = 'master',
            ['CREATED_AT', 'ID', 'NLD_ID'],
            ['CREATED_AT', 'DEN_THANG', 'ID', 'MASTER_ID', 'NLD_ID', 'TU_THANG']
        ) AS required,
        [name FOR name IN required IF NOT list_contains(header, name)] AS missing
    FROM parsed
),
record AS (
    SELECT delivery_id, file_kind, header, is_malformed,
        generate_subscripts(data, 1) AS record_no, unnest(data) AS fields
    FROM file
),
cell AS (
    SELECT delivery_id, file_kind, map(header, [nullif(field, '') FOR field IN fields]) AS value
    FROM record
    WHERE NOT is_malformed
)
