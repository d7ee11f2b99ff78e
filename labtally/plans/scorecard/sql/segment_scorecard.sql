WITH segments AS (
    SELECT trim(account_number, ' ') AS account, list(DISTINCT lower(trim(market_segment, ' '))) AS names
    FROM accounts
    WHERE trim(market_segment, ' ') <> ''
    GROUP BY ALL
), shipments AS (
    SELECT *, is_shipped_case AND trim(case_number, ' ') <> '' AS is_delivery,
           if(case_number IS NULL, NULL, (report_date, business_unit_l1, business_unit_l2, case_number)) AS case_day,
           CASE WHEN names IS NULL THEN 'unknown'
                WHEN list_contains(names, 'university') THEN 'university'
                WHEN len(names) = 1 THEN names[1]
                ELSE 'mixed' END AS segment
    FROM fact_case_shipped LEFT JOIN segments ON account = trim(account_id, ' ')
    WHERE report_date >= DATE '2024-04-01' AND trim(business_unit_l2, ' ') <> ''
)
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, segment,
       count(DISTINCT case_day) FILTER (is_delivery) AS shipped,
       count(DISTINCT case_day) FILTER (is_delivery AND is_on_time_delivery) / nullif(shipped, 0) AS otd,
       (count(DISTINCT case_day) - count(DISTINCT case_day) FILTER (is_remake AND contains(lower(remake_fault), 'lab')))
           / nullif(count(DISTINCT case_day), 0) AS quality,
       sum(tat_business_days) / nullif(count(DISTINCT case_day) FILTER (tat_business_days IS NOT NULL), 0) AS tat
FROM shipments
GROUP BY month_start, segment
