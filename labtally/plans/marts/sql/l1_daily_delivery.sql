-- uses: parent_shipments
SELECT report_date, business_unit_l1,
       count(DISTINCT case_number) AS shipped_case_count,
       count(DISTINCT if(is_on_time_delivery, case_number, NULL)) AS on_time_case_count,
       count(tat_business_days) AS tat_rows,
       CAST(sum(tat_business_days) AS BIGINT) AS tat_sum,
       avg(tat_business_days) AS avg_tat_business_days
FROM parent_shipments
GROUP BY ALL
