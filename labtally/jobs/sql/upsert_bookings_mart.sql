-- uses: attributed_lines
SELECT report_date, business_unit_l1, business_unit_l2,
       CAST(sum(price) AS DECIMAL(28, 2)) AS bookings,
       CAST(sum(price) FILTER (NOT in_batch) AS DECIMAL(28, 2)) AS previous_bookings,
       CASE WHEN bool_and(in_batch) THEN 'inserted' WHEN bool_or(in_batch) THEN 'updated' ELSE 'kept' END AS change_kind
FROM (SELECT *, loaded_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AS in_batch FROM attributed_lines)
GROUP BY ALL
