-- uses: bookings_daily_l2, parent_invoice_lines
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, business_unit_l2,
       CAST(ifnull(sum(bookings), 0) AS DECIMAL(28, 2)) AS product_bookings,
       CAST(ifnull(sum(line_revenue), 0) AS DECIMAL(28, 2)) AS invoice_bookings,
       CAST(invoice_bookings - product_bookings AS DECIMAL(28, 2)) AS gap,
       gap / nullif(product_bookings, 0) AS gap_share
FROM (
    SELECT * FROM bookings_daily_l2
    UNION ALL BY NAME
    SELECT received_date AS report_date, trim(business_unit_l2, ' ') AS business_unit_l2, line_revenue
    FROM parent_invoice_lines
)
WHERE report_date >= DATE '2024-04-01' AND business_unit_l2 <> ''
GROUP BY month_start, business_unit_l2
