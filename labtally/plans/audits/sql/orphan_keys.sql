WITH links AS (
    SELECT 'shipment_case' AS link_name, 'cases' AS master, report_date, case_number AS stored, case_number AS sought
    FROM fact_case_shipped
    UNION ALL SELECT 'invoice_case', 'cases', report_date, case_number, case_number FROM fact_invoice_line
    UNION ALL
    SELECT 'shipment_account', 'accounts', report_date, account_id, trim(account_id, ' ') FROM fact_case_shipped
), masters AS (
    SELECT 'cases' AS master, case_number AS known FROM cases
    UNION SELECT 'accounts', trim(account_number, ' ') FROM accounts
), outcomes AS (
    SELECT *,
           CASE WHEN ifnull(trim(stored, ' '), '') = '' THEN 'blank'
                WHEN EXISTS (FROM masters WHERE master = links.master AND known = sought) THEN 'matched'
                WHEN EXISTS (
                    FROM masters WHERE master = links.master AND lower(trim(known, ' ')) = lower(trim(sought, ' '))
                ) THEN 'near'
                ELSE 'orphan' END AS outcome
    FROM links
    WHERE report_date >= DATE '2024-04-01'
)
SELECT link_name, CAST(date_trunc('month', report_date) AS DATE) AS month_start, outcome,
       count(*) AS row_count, count(DISTINCT stored) AS key_count
FROM outcomes
GROUP BY ALL
