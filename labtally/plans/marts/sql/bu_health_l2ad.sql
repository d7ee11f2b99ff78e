-- uses: parent_shipments, case_flags
SELECT report_date, business_unit_l1, business_unit_l2, analog_digital,
       CAST(count(DISTINCT case_number) AS DECIMAL(18, 0)) AS shipped_case_count,
       CAST(count(DISTINCT if(is_on_time_delivery, case_number, NULL)) AS DECIMAL(18, 0)) AS on_time_case_count,
       CAST(count(DISTINCT remade) AS DECIMAL(18, 0)) AS remake_case_count,
       CAST(count(DISTINCT if(remake_fault = 'Lab Fault', remade, NULL)) AS DECIMAL(18, 0)) AS lab_fault_remake_count,
       avg(tat_business_days) AS avg_tat_business_days
FROM (SELECT *, if(is_remake, case_number, NULL) AS remade FROM parent_shipments)
LEFT JOIN case_flags USING (case_number)
GROUP BY ALL
