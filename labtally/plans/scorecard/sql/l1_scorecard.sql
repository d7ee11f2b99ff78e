-- uses: l1_daily_money, l1_daily_delivery
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, business_unit_l1,
       CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(bookings) AS DECIMAL(28, 2)) AS bookings,
       CAST(sum(shipped_case_count) AS BIGINT) AS shipped,
       sum(on_time_case_count) / nullif(sum(shipped_case_count), 0) AS otd,
       sum(tat_sum) / nullif(sum(tat_rows), 0) AS tat
FROM (SELECT * FROM l1_daily_money UNION ALL BY NAME SELECT * FROM l1_daily_delivery)
GROUP BY ALL
