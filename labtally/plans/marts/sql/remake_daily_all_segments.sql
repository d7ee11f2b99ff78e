SELECT report_date, business_unit_l1, business_unit_l2,
       CAST(count(DISTINCT case_number) AS INTEGER) AS shipped_case_count,
       CAST(count(DISTINCT remade) AS INTEGER) AS remake_case_count,
       CAST(count(DISTINCT if(contains(lower(remake_fault), 'lab'), remade, NULL)) AS INTEGER) AS lab_fault_remake_count
FROM (SELECT *, if(is_remake, case_number, NULL) AS remade FROM fact_case_shipped)
WHERE report_date >= DATE '2024-04-01' AND trim(business_unit_l2, ' ') <> ''
GROUP BY ALL
