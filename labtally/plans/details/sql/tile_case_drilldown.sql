-- uses: counted_shipments
WITH issues AS (
    SELECT *, 'late' AS issue FROM counted_shipments WHERE is_delivery
    UNION ALL SELECT *, 'lab_fault' FROM counted_shipments WHERE case_number IS NOT NULL
)
SELECT report_date, business_unit_l1, business_unit_l2, case_number, issue, ifnull(tab_key, 'other') AS tab_key,
       count(*) AS row_count, min(trim(account_id, ' ')) AS account_id, max(tat_business_days) AS max_tat
FROM issues LEFT JOIN bu_tabs USING (business_unit_l2)
GROUP BY report_date, business_unit_l1, business_unit_l2, case_number, issue, tab_key
HAVING if(issue = 'late', count(*) FILTER (is_on_time_delivery) = 0,
          count(*) FILTER (is_remake AND contains(lower(remake_fault), 'lab')) > 0)
