WITH {{full_export}}, {{versions}}, {{cleaned_periods}},
payload AS (
    SELECT id, raw_response, json_extract(try_cast(raw_response AS JSON), '$.listDetails') AS found,
        if(json_type(found) = 'ARRAY', found, NULL)::JSON[] AS entries
    FROM version
),
entry AS (SELECT id, unnest(entries) AS entry FROM payload),
unmatched AS (
    FROM entry e ANTI JOIN cleaned d
    ON d.master_id = e.id AND tu_thang = (entry ->> 'tuThang') AND den_thang = (entry ->> 'denThang')
),
counted AS (
    SELECT id, raw_response, len(entries) AS payload_periods,
        (SELECT count(DISTINCT d.id) FROM detail d WHERE d.master_id = p.id) AS detail_periods,
        if(entries IS NULL, NULL, (SELECT count(*) FROM unmatched u WHERE u.id = p.id))
            AS unmatched_entries
    FROM payload p
)
SELECT id, CASE
    WHEN raw_response IS NULL THEN 'NO_PAYLOAD'
    WHEN payload_periods IS NULL THEN 'UNREADABLE'
    WHEN payload_periods = detail_periods AND unmatched_entries = 0 THEN 'MATCH'
    ELSE 'DIFFERENT'
END AS status, payload_periods, detail_periods, unmatched_entries
FROM counted
