CASE WHEN regexp_full_match(
    created_at, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
) AND created_at >= '0001' THEN try_cast(created_at AS TIMESTAMP) END
