-- uses: bu_health_l2ad, bu_revenue_l2ad, bu_bookings_l2ad
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, business_unit_l2, analog_digital,
       CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(bookings) AS DECIMAL(28, 2)) AS bookings,
       CAST(sum(shipped_case_count) AS BIGINT) AS shipped,
       sum(on_time_case_count) / nullif(sum(shipped_case_count), 0) AS otd,
       sum(remake_case_count) / nullif(sum(shipped_case_count), 0) AS remake_rate,
       sum(shipped_case_count - lab_fault_remake_count) / nullif(sum(shipped_case_count), 0) AS quality,
       avg(tat_business_days) AS tat
FROM (
    SELECT * FROM bu_health_l2ad
    UNION ALL BY NAME SELECT * FROM bu_revenue_l2ad
    UNION ALL BY NAME SELECT * FROM bu_bookings_l2ad
    UNION ALL BY NAME SELECT * FROM parent_shipments LEFT JOIN case_flags USING (case_number)
)
GROUP BY ALL
