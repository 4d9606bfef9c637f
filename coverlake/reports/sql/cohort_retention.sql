WITH {{full_export}}, {{silver_layer}},
member AS (
    SELECT so_so_bhxh, year(min(first_day))::INT AS cohort_year,
        count(*) OVER (PARTITION BY cohort_year) AS cohort_size
    FROM period
    WHERE so_so_bhxh IS NOT NULL
    GROUP BY so_so_bhxh
)
SELECT cohort_year, report_year - cohort_year AS years_since, cohort_size,
    count(DISTINCT so_so_bhxh) AS active_people, active_people / cohort_size AS retention
FROM period_month JOIN member USING (so_so_bhxh)
GROUP BY cohort_year, report_year, cohort_size
