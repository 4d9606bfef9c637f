WITH {{export_cells}},
declared(table_name, column_name) AS (
    SELECT 'raw_master', column_name FROM (DESCRIBE raw_master)
    UNION ALL
    SELECT 'raw_detail', column_name FROM (DESCRIBE raw_detail)
),
counted AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS times
    FROM declared LEFT JOIN cell USING (table_name, column_name)
)
SELECT table_name, column_name, count(row_id) AS row_count, row_count - count(value) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows, count(DISTINCT value) AS distinct_values,
    max(length(value))::INT AS max_length, first(value ORDER BY times DESC, value) AS top_value,
    max(times) AS top_rows
FROM counted
GROUP BY table_name, column_name
