-- uses: bu_health_l2ad, bu_revenue_l2ad, bu_bookings_l2ad, l1_daily_delivery, l1_daily_money
WITH sides AS (
    SELECT *, true AS detailed FROM bu_health_l2ad
    UNION ALL BY NAME SELECT *, true AS detailed FROM bu_revenue_l2ad
    UNION ALL BY NAME SELECT *, true AS detailed FROM bu_bookings_l2ad
    UNION ALL BY NAME SELECT *, false AS detailed FROM l1_daily_delivery
    UNION ALL BY NAME SELECT *, false AS detailed FROM l1_daily_money
), months AS (
    SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, business_unit_l1, measure_name,
           CAST(ifnull(sum(amount) FILTER (detailed), 0) AS DECIMAL(28, 2)) AS detail_total,
           CAST(ifnull(sum(amount) FILTER (NOT detailed), 0) AS DECIMAL(28, 2)) AS l1_total
    FROM (
        SELECT *, unnest(['revenue', 'bookings', 'shipped', 'on_time']) AS measure_name,
               unnest([revenue, bookings, shipped_case_count, on_time_case_count]) AS amount
        FROM sides
    )
    GROUP BY ALL
)
SELECT *, CAST(detail_total - l1_total AS DECIMAL(28, 2)) AS gap, detail_total = l1_total AS ok FROM months
