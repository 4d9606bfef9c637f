WITH RECURSIVE source AS (
    SELECT doc_id, NULL::VARCHAR AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM source
),
item_window AS (
    SELECT item_id, least(len(words), 10) AS size, unnest(
        [array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM worded WHERE item_id IS NOT NULL AND len(words) > 0
),
document_window AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first, unnest(
        [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT size FROM item_window) WHERE doc_id IS NOT NULL
),
hit AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(first, first + size)) AS word
        FROM document_window JOIN item_window USING (phrase)
    )
    GROUP BY doc_id
),
placed AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS term
    FROM worded WHERE doc_id IS NOT NULL
),
opening AS (
    SELECT DISTINCT unnest([array_to_string(terms[1:i], ' ') FOR i IN range(1, len(terms) + 1)]) AS phrase
    FROM (SELECT string_split(phrase, ' ') AS terms FROM item_window)
),
begun(doc_id, first, last, inserted, phrase) AS (
    SELECT doc_id, place, place, 0, term FROM placed WHERE term IN (FROM opening)
    UNION
    SELECT doc_id, first, place, inserted + skipped, phrase || ' ' || term
    FROM (SELECT *, last + 1 + skipped AS place FROM (SELECT *, unnest([0, 1, 2]) AS skipped FROM begun))
    JOIN placed USING (doc_id, place)
    WHERE inserted + skipped <= 2 AND phrase || ' ' || term IN (FROM opening)
),
near_hit AS (
    SELECT doc_id, count(DISTINCT word) AS n_near_hit, count(DISTINCT item_id) AS n_near_items
    FROM (
        SELECT doc_id, item_id, unnest(range(first, min(last) + 1)) AS word
        FROM begun JOIN item_window USING (phrase)
        GROUP BY doc_id, item_id, phrase, first
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hit.n_hit IS NOT NULL AS contaminated,
    coalesce(n_near_hit, 0) AS n_near_hit, coalesce(n_near_items, 0) AS n_near_items
FROM worded LEFT JOIN hit USING (doc_id) LEFT JOIN near_hit USING (doc_id)
WHERE doc_id IS NOT NULL
