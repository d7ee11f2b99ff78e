-- The cases that late_delivery_model scores, with their true outcome.
-- uses: counted_shipments
SELECT case_number, count(*) FILTER (is_on_time_delivery) = 0 AS is_late
FROM counted_shipments
WHERE is_delivery
GROUP BY case_number
HAVING min(report_date) >= DATE '2026-03-01'
