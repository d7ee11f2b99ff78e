-- uses: bookings_daily_l2, remake_daily_l2_ops, tab_units
SELECT tab_key, CAST(date_trunc('month', report_date) AS DATE) AS month_start,
       CAST(sum(bookings) AS DECIMAL(28, 2)) AS bookings,
       CAST(sum(shipped_case_count) AS BIGINT) AS shipped,
       CAST(sum(remake_case_count) AS BIGINT) AS remakes,
       sum(remake_case_count) / nullif(sum(shipped_case_count), 0) AS remake_rate
FROM (SELECT * FROM bookings_daily_l2 UNION ALL BY NAME SELECT * FROM remake_daily_l2_ops)
JOIN tab_units USING (business_unit_l2)
GROUP BY ALL
