-- uses: parent_invoice_lines, case_flags
SELECT received_date AS report_date, business_unit_l1, business_unit_l2, analog_digital,
       CAST(sum(line_revenue) AS DECIMAL(28, 2)) AS bookings
FROM parent_invoice_lines LEFT JOIN case_flags USING (case_number)
WHERE received_date >= DATE '2024-04-01'
GROUP BY ALL
