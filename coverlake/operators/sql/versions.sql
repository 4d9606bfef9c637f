-- The relations version, each with its readable time, and current_version.
version AS (SELECT DISTINCT *, {{readable_time}} AS stored_at FROM master),
current_version AS (
    FROM version
    QUALIFY row_number() OVER (
        PARTITION BY so_so_bhxh
        ORDER BY stored_at DESC NULLS LAST, try_cast(id AS HUGEINT) DESC NULLS LAST
    ) = 1
)
