-- uses: otd_daily_l2_ops, tat_daily_l2_ops, remake_daily_l2_ops
SELECT mart, CAST(date_trunc('month', report_date) AS DATE) AS month_start,
       if(report_date < DATE '2025-04-01', 1, 2) AS finished_in_run,
       count(*) AS row_count, CAST(sum(case_count) AS BIGINT) AS case_total
FROM (
    SELECT 'tat' AS mart, report_date, case_count FROM tat_daily_l2_ops
    UNION ALL SELECT 'otd', report_date, shipped_case_count FROM otd_daily_l2_ops
    UNION ALL SELECT 'remake', report_date, shipped_case_count FROM remake_daily_l2_ops
)
GROUP BY ALL
