SELECT remake_fault, count(*) AS row_count, count(DISTINCT case_number) AS case_count,
       ifnull(remake_fault = 'Lab Fault', false) AS exact_rule,
       ifnull(contains(lower(remake_fault), 'lab'), false) AS substring_rule,
       exact_rule <> substring_rule AS rules_differ
FROM fact_case_shipped
WHERE is_remake AND report_date >= DATE '2024-04-01'
GROUP BY remake_fault
