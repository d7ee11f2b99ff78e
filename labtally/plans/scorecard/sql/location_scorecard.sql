SELECT *, if(otd < 0.92, 1, 0) + if(tat > 5, 1, 0) AS standards_missed
FROM (
    SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, location_id,
           CAST(ifnull(sum(shipped_case_count), 0) AS BIGINT) AS shipped,
           CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue,
           sum(on_time_case_count) / nullif(sum(shipped_case_count), 0) AS otd,
           sum(tat_sum) / nullif(sum(case_count), 0) AS tat
    FROM (
        SELECT * FROM daily_revenue_by_bu
        UNION ALL BY NAME SELECT * FROM otd_daily_l2
        UNION ALL BY NAME SELECT * FROM tat_daily_l2
    )
    WHERE report_date >= DATE '2024-04-01' AND trim(business_unit_l2, ' ') <> ''
    GROUP BY ALL
)
