SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, business_unit_l2,
       CAST(sum(revenue) AS DECIMAL(28, 2)) AS by_bu_revenue,
       CAST(sum(second_revenue) AS DECIMAL(28, 2)) AS l2_revenue,
       CAST(ifnull(l2_revenue, 0) - ifnull(by_bu_revenue, 0) AS DECIMAL(28, 2)) AS gap,
       gap = 0 AS ok
FROM (
    SELECT * FROM daily_revenue_by_bu
    UNION ALL BY NAME SELECT * RENAME (revenue AS second_revenue) FROM daily_revenue_l2
)
GROUP BY month_start, business_unit_l2
