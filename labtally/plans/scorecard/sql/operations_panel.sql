-- uses: non_university_shipments
WITH units AS (
    SELECT report_date, business_unit_l1, business_unit_l2,
           count(DISTINCT delivered) AS delivered,
           count(DISTINCT if(is_on_time_delivery, delivered, NULL)) AS punctual,
           count(DISTINCT case_number) AS named,
           count(DISTINCT if(is_remake AND contains(lower(remake_fault), 'lab'), case_number, NULL)) AS lab_faults,
           sum(tat_business_days) AS tat_sum,
           count(tat_business_days) AS tat_rows
    FROM (
        SELECT *, if(is_shipped_case AND trim(case_number, ' ') <> '', case_number, NULL) AS delivered
        FROM non_university_shipments
    )
    GROUP BY ALL
)
SELECT report_date,
       CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue,
       CAST(ifnull(sum(delivered), 0) AS BIGINT) AS shipped,
       CAST(ifnull(sum(punctual), 0) AS BIGINT) AS on_time,
       sum(punctual) / nullif(sum(delivered), 0) AS otd,
       sum(named - lab_faults) / nullif(sum(named), 0) AS quality,
       sum(tat_sum) / nullif(sum(tat_rows), 0) AS tat
FROM (SELECT * FROM units UNION ALL BY NAME SELECT * FROM daily_revenue_by_bu)
WHERE report_date IS NOT NULL AND trim(business_unit_l2, ' ') <> ''
GROUP BY ALL
