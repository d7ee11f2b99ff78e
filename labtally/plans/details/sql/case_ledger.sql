WITH bookings AS (
    SELECT trim(case_number, ' ') AS case_number, sum(price_net) AS prices, min(received_date) AS first_received
    FROM line_items GROUP BY ALL
), shipments AS (
    SELECT trim(case_number, ' ') AS case_number, min(report_date) AS first_shipped, 'shipped' AS stage
    FROM fact_case_shipped WHERE is_shipped_case GROUP BY ALL
), invoices AS (
    SELECT trim(case_number, ' ') AS case_number, sum(line_revenue) AS revenue, min(report_date) AS first_invoiced,
           'invoiced' AS stage
    FROM fact_invoice_line GROUP BY ALL
)
SELECT case_number,
       CAST(ifnull(prices, 0) AS DECIMAL(28, 2)) AS booked,
       CAST(ifnull(revenue, 0) AS DECIMAL(28, 2)) AS invoiced,
       CAST(booked - invoiced AS DECIMAL(28, 2)) AS open_amount,
       first_received, first_shipped, first_invoiced,
       coalesce(invoices.stage, shipments.stage, 'booked') AS stage
FROM bookings FULL JOIN shipments USING (case_number) FULL JOIN invoices USING (case_number)
WHERE case_number <> ''
