-- uses: counted_shipments
SELECT report_date, business_unit_l1, business_unit_l2,
       CAST(count(DISTINCT case_number) AS INTEGER) AS shipped_case_count,
       CAST(count(DISTINCT if(is_on_time_delivery, case_number, NULL)) AS INTEGER) AS on_time_case_count
FROM counted_shipments
WHERE is_delivery
GROUP BY ALL
