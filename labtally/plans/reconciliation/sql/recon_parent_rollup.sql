WITH units AS (
    SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, business_unit_l1, business_unit_l2,
           CAST(sum(shipped_case_count) AS BIGINT) AS shipped, sum(on_time_case_count) AS on_time
    FROM otd_daily_l2
    WHERE report_date >= DATE '2024-04-01' AND trim(business_unit_l2, ' ') <> ''
    GROUP BY ALL
), rates AS (
    SELECT * EXCLUDE (on_time), on_time / nullif(shipped, 0) AS unit_otd,
           sum(on_time) OVER parent / nullif(sum(shipped) OVER parent, 0) AS parent_otd
    FROM units
    WINDOW parent AS (PARTITION BY month_start, business_unit_l1)
)
SELECT *, unit_otd - parent_otd AS gap, (unit_otd >= 0.92) <> (parent_otd >= 0.92) AS verdict_differs FROM rates
