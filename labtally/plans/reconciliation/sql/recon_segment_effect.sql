-- uses: otd_daily_l2_ops
WITH all_segments AS (
    SELECT report_date, business_unit_l1, business_unit_l2, count(DISTINCT case_number) AS all_cases
    FROM fact_case_shipped
    WHERE is_shipped_case AND trim(case_number, ' ') <> ''
    GROUP BY ALL
)
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, business_unit_l2,
       CAST(ifnull(sum(shipped_case_count), 0) AS BIGINT) AS snapshot_shipped,
       CAST(ifnull(sum(ops_cases), 0) AS BIGINT) AS ops_shipped,
       CAST(ifnull(sum(all_cases), 0) AS BIGINT) AS all_segment_shipped,
       all_segment_shipped - ops_shipped AS university_cases,
       snapshot_shipped - all_segment_shipped AS unexplained,
       sum(on_time_case_count) / nullif(snapshot_shipped, 0) AS snapshot_otd,
       sum(ops_on_time) / nullif(ops_shipped, 0) AS ops_otd
FROM (
    SELECT * FROM otd_daily_l2
    UNION ALL BY NAME SELECT * FROM all_segments
    UNION ALL BY NAME
    SELECT * RENAME (shipped_case_count AS ops_cases, on_time_case_count AS ops_on_time) FROM otd_daily_l2_ops
)
WHERE report_date >= DATE '2024-04-01' AND trim(business_unit_l2, ' ') <> ''
GROUP BY month_start, business_unit_l2
