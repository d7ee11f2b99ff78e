-- uses: counted_shipments
SELECT report_date, business_unit_l1, business_unit_l2, case_number, count(*) AS row_count,
       CAST(sum(tat_business_days) AS BIGINT) AS tat_sum,
       min(tat_business_days) AS tat_min, max(tat_business_days) AS tat_max
FROM counted_shipments
WHERE tat_business_days IS NOT NULL
GROUP BY report_date, business_unit_l1, business_unit_l2, case_number
HAVING row_count >= 2 OR case_number IS NULL
