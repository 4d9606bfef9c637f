WITH RECURSIVE held AS (
    SELECT DISTINCT nld_id, trim(so_so_bhxh, ' ') AS book
    FROM raw_master
    WHERE upper(book) NOT IN ('', 'NULL', 'N/A')
),
reach(nld_id, other) AS (
    SELECT nld_id, nld_id FROM raw_master
    UNION
    SELECT reach.nld_id, b.nld_id FROM reach JOIN held a ON a.nld_id = other JOIN held b USING (book)
)
SELECT reach.nld_id, min(other) AS cluster_id, count(DISTINCT other) AS workers,
    count(DISTINCT book) AS books
FROM reach LEFT JOIN held ON held.nld_id = other
GROUP BY reach.nld_id
