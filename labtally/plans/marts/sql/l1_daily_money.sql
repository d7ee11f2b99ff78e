-- uses: parent_invoice_lines
SELECT report_date, business_unit_l1,
       CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(bookings) AS DECIMAL(28, 2)) AS bookings
FROM (
    SELECT report_date, business_unit_l1, line_revenue AS revenue FROM parent_invoice_lines
    UNION ALL BY NAME
    SELECT received_date AS report_date, business_unit_l1, line_revenue AS bookings FROM parent_invoice_lines
)
WHERE report_date >= DATE '2024-04-01'
GROUP BY ALL
