-- uses: tab_units
WITH months AS (
    SELECT tab_key, CAST(date_trunc('month', report_date) AS DATE) AS month_start,
           CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue
    FROM daily_revenue_by_bu JOIN tab_units USING (business_unit_l2)
    WHERE report_date BETWEEN DATE '2024-04-01' AND DATE '2026-06-09'
    GROUP BY ALL
)
SELECT tab_key, month_start,
       CAST(len(weekdays) AS INTEGER) AS working_days,
       CAST(len([d FOR d IN weekdays IF d <= DATE '2026-06-09']) AS INTEGER) AS elapsed_days,
       revenue,
       revenue / nullif(elapsed_days, 0) AS revenue_per_day,
       revenue * working_days / nullif(elapsed_days, 0) AS projected_revenue
FROM (
    SELECT *, [d FOR d IN generate_series(month_start, last_day(month_start), INTERVAL 1 DAY) IF isodow(d) <= 5]
                  AS weekdays
    FROM months
)
