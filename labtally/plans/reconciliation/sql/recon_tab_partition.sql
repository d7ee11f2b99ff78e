-- uses: bookings_daily_l2, otd_daily_l2_ops, tab_units
WITH months AS (
    SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, measure_name,
           CAST(ifnull(sum(amount) FILTER (tab_key = 'all'), 0) AS DECIMAL(28, 2)) AS all_total,
           CAST(ifnull(sum(amount) FILTER (tab_key NOT IN ('all', 'other')), 0) AS DECIMAL(28, 2)) AS named_total,
           CAST(ifnull(sum(amount) FILTER (tab_key = 'other'), 0) AS DECIMAL(28, 2)) AS other_total
    FROM (
        SELECT report_date, business_unit_l2, 'revenue' AS measure_name, revenue AS amount FROM daily_revenue_by_bu
        UNION ALL SELECT report_date, business_unit_l2, 'bookings', bookings FROM bookings_daily_l2
        UNION ALL SELECT report_date, business_unit_l2, 'shipped', shipped_case_count FROM otd_daily_l2_ops
    )
    JOIN tab_units USING (business_unit_l2)
    WHERE report_date >= DATE '2024-04-01'
    GROUP BY ALL
)
SELECT *, named_total + other_total = all_total AS ok FROM months
