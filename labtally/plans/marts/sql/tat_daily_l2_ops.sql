-- uses: counted_shipments
SELECT report_date, business_unit_l1, business_unit_l2,
       CAST(count(DISTINCT case_number) AS INTEGER) AS case_count,
       CAST(sum(tat_business_days) AS DECIMAL(18, 0)) AS tat_sum
FROM counted_shipments
WHERE tat_business_days IS NOT NULL
GROUP BY ALL
