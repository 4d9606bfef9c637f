WITH master AS (SELECT false AS is_new, * FROM raw_master UNION ALL SELECT true, * FROM next_master),
detail AS (SELECT false AS is_new, * FROM raw_detail UNION ALL SELECT true, * FROM next_detail),
cell AS (
    SELECT 'raw_master' AS table_name, *
    FROM (SELECT is_new, nld_id AS worker, COLUMNS(* EXCLUDE is_new)::VARCHAR FROM master)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_new, worker))))
    UNION ALL
    SELECT 'raw_detail', *
    FROM (SELECT is_new, nld_id AS worker, COLUMNS(* EXCLUDE is_new)::VARCHAR FROM detail)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_new, worker))))
),
side AS (
    SELECT table_name, column_name, is_new, count(*) AS n_rows, count(value) AS filled,
        count(DISTINCT worker) + count(*) FILTER (worker IS NULL) AS workers,
        count(DISTINCT worker) FILTER (value IS NOT NULL) + count(value) FILTER (worker IS NULL) AS owners
    FROM cell
    GROUP BY table_name, column_name, is_new
),
size AS (
    SELECT table_name, column_name,
        sum(if(is_new, 0, n_rows)) AS old_rows, sum(if(is_new, n_rows, 0)) AS new_rows,
        sum(if(is_new, 0, filled)) AS old_filled, sum(if(is_new, filled, 0)) AS new_filled,
        sum(if(is_new, 0, owners)) AS old_owners, sum(if(is_new, owners, 0)) AS new_owners,
        sum(filled) / sum(n_rows) AS pooled,
        sum(owners) / sum(workers) / nullif(pooled, 0) AS draws_per_worker,
        sum(if(is_new, 0, workers)) * draws_per_worker AS old_draws,
        sum(if(is_new, workers, 0)) * draws_per_worker AS new_draws
    FROM side
    GROUP BY table_name, column_name
),
fill_rate AS (
    SELECT *, old_filled / nullif(old_rows, 0) AS old_rate, new_filled / nullif(new_rows, 0) AS new_rate,
        coalesce(abs(new_rate - old_rate) > greatest(
            0.05 * greatest(old_rate, new_rate),
            4 * sqrt(pooled * (1 - pooled) * (1 / greatest(old_draws, 1) + 1 / greatest(new_draws, 1)))
        ), false) AS fill_moved
    FROM size
),
described AS (
    SELECT table_name, column_name, is_new,
        CASE
            WHEN upper(trim(value, ' ')) IN ('', 'NULL', 'N/A') THEN 'NO_VALUE'
            WHEN regexp_full_match(value, '-?\d+(\.\d+)?') THEN 'NUMBER'
            WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?')
                AND value >= '0001' THEN 'TIME'
            ELSE 'TEXT'
        END AS "TYPE",
        CASE
            WHEN column_name IN ('tu_thang', 'den_thang') THEN if(
                regexp_full_match(value, ' *(19[6-9]\d|20[01]\d|202[0-6])(0[1-9]|1[0-2])(\.0)? *'),
                'VALID', 'INVALID')
            WHEN column_name = 'muc_luong' THEN if(
                regexp_full_match(replace(trim(value, ' '), ',', ''), '\d+(\.\d+)?')
                    AND try_cast(replace(value, ',', '') AS DECIMAL(38, 2)) < 10000000000000000,
                'VALID', 'INVALID')
        END AS "CLEANING",
        CASE
            WHEN column_name IN ('id', 'master_id', 'nld_id') THEN NULL
            WHEN length(value) > 32 THEN 'LONG'
            ELSE length(value)::VARCHAR
        END AS "LENGTH",
        CASE
            WHEN column_name IN ('id', 'master_id', 'nld_id') THEN NULL
            WHEN length(value) > 32 THEN 'LONG'
            ELSE regexp_replace(regexp_replace(value, '[A-Za-z]+', 'a', 'g'), '\d+', '9', 'g')
        END AS "SHAPE"
    FROM cell
    WHERE value IS NOT NULL
),
counted AS (
    SELECT table_name, column_name, aspect, kind AS form,
        count(*) FILTER (NOT is_new) AS old_cells, count(*) FILTER (is_new) AS new_cells
    FROM (FROM described UNPIVOT (kind FOR aspect IN ("TYPE", "CLEANING", "LENGTH", "SHAPE")))
    GROUP BY table_name, column_name, aspect, kind
),
named AS (
    SELECT *, if(
        aspect IN ('LENGTH', 'SHAPE') AND 20 * old_cells <= old_filled AND 20 * new_cells <= new_filled,
        'OTHER', form) AS kind
    FROM counted JOIN fill_rate USING (table_name, column_name)
)
SELECT table_name, column_name, aspect, kind,
    sum(old_cells) / greatest(old_filled, 1) AS old_share,
    sum(new_cells) / greatest(new_filled, 1) AS new_share,
    abs(new_share - old_share) > 0.05 AND if(
        least(old_filled, new_filled) = 0,
        fill_moved,
        abs(new_share - old_share) > 2 * sqrt(1 / old_owners + 1 / new_owners)) AS has_drifted
FROM named
GROUP BY table_name, column_name, aspect, kind, old_filled, new_filled, old_owners, new_owners, fill_moved
UNION ALL
SELECT table_name, column_name, 'FILL', 'FILLED', old_rate, new_rate, fill_moved FROM fill_rate
