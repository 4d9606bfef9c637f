WITH {{delivered_files}}
SELECT delivery_id, file_kind, record_no,
    len(fields)::INT AS record_fields, len(header)::INT AS header_fields
FROM record
WHERE record_fields != header_fields
