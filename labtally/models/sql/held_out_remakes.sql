-- The cases that remake_fault_model scores, with their tag where they have one.
SELECT case_number, bool_or(contains(lower(remake_fault), 'lab')) FILTER (trim(remake_fault, ' ') <> '') AS lab_fault
FROM fact_case_shipped
WHERE is_remake AND report_date IS NOT NULL AND trim(case_number, ' ') <> ''
GROUP BY case_number
HAVING lab_fault IS NULL OR min(report_date) >= DATE '2026-01-01'
