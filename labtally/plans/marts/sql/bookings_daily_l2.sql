-- uses: attributed_lines
SELECT report_date, business_unit_l1, business_unit_l2, CAST(sum(price) AS DECIMAL(28, 2)) AS bookings
FROM attributed_lines
GROUP BY ALL
