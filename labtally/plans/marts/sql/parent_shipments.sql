-- The shipments behind the top-level and the analog/digital marts.
SELECT * FROM fact_case_shipped WHERE report_date >= DATE '2024-04-01' AND trim(business_unit_l1, ' ') <> ''
