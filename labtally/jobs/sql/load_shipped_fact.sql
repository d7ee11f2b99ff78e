SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start,
       CASE WHEN report_date IS NULL THEN 'no_date'
            WHEN report_date < DATE '2024-04-01' THEN 'before_floor'
            WHEN trim(concat(business_unit_l1, business_unit_l2), ' ') = '' THEN 'no_unit'
            ELSE 'loaded' END AS outcome,
       count(*) AS row_count, count(DISTINCT case_number) AS case_count
FROM fact_case_shipped
GROUP BY ALL
