-- The shipments behind the scorecard, and whether each counts for on-time delivery.
-- uses: non_university_shipments
SELECT *, coalesce(is_shipped_case AND trim(case_number, ' ') <> '', false) AS is_delivery
FROM non_university_shipments
WHERE report_date >= DATE '2024-04-01'
