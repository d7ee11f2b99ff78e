-- The snapshot profile's cards per tab and month.
-- uses: remake_daily_all_segments, bookings_daily_l2, tab_units
SELECT tab_key, CAST(date_trunc('month', report_date) AS DATE) AS month_start,
       CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue,
       sum(remake_shipped - lab_fault_remake_count) / nullif(sum(remake_shipped), 0) AS quality,
       sum(on_time_case_count) / nullif(sum(shipped_case_count), 0) AS otd,
       sum(tat_sum) / nullif(sum(case_count), 0) AS tat,
       CAST(sum(bookings) AS DECIMAL(28, 2)) AS bookings
FROM (
    SELECT * FROM daily_revenue_l2
    UNION ALL BY NAME SELECT * FROM otd_daily_l2
    UNION ALL BY NAME SELECT * FROM tat_daily_l2
    UNION ALL BY NAME SELECT * RENAME (shipped_case_count AS remake_shipped) FROM remake_daily_all_segments
    UNION ALL BY NAME SELECT * FROM bookings_daily_l2
)
JOIN tab_units USING (business_unit_l2)
GROUP BY ALL
