-- uses: bookings_daily_l2
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, business_unit_l2,
       CAST(round(1000 * sum(on_time_case_count) / nullif(sum(shipped_case_count), 0)) / 10 AS DECIMAL(18, 1))
           AS otd_pct,
       CAST(round(100 * sum(tat_sum) / nullif(sum(case_count), 0)) / 100 AS DECIMAL(18, 2)) AS tat_days,
       CAST(sum(bookings) AS DECIMAL(28, 2)) AS bookings
FROM (
    SELECT * FROM otd_daily_l2
    UNION ALL BY NAME SELECT * FROM tat_daily_l2
    UNION ALL BY NAME SELECT * FROM bookings_daily_l2
)
WHERE report_date IS NOT NULL AND trim(business_unit_l2, ' ') <> ''
GROUP BY ALL
