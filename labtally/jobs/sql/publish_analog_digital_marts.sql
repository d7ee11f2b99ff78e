-- uses: bu_health_l2ad, bu_revenue_l2ad, bu_bookings_l2ad
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, business_unit_l2,
       CAST(sum(shipped_case_count) AS BIGINT) AS shipped,
       CAST(round(1000 * sum(on_time_case_count) / nullif(shipped, 0)) / 10 AS DECIMAL(18, 1)) AS otd_pct,
       CAST(round(1000 * sum(remake_case_count) / nullif(shipped, 0)) / 10 AS DECIMAL(18, 1)) AS remake_pct,
       CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(bookings) AS DECIMAL(28, 2)) AS bookings,
       weighted_avg(avg_tat_business_days, greatest(shipped_case_count, 1)) AS tat_days
FROM (
    SELECT * FROM bu_health_l2ad
    UNION ALL BY NAME SELECT * FROM bu_revenue_l2ad
    UNION ALL BY NAME SELECT * FROM bu_bookings_l2ad
)
WHERE trim(business_unit_l2, ' ') <> ''
GROUP BY month_start, business_unit_l2
