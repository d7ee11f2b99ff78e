WITH feed AS (
    SELECT report_date, business_unit_l2, ifnull(sum(revenue), 0) AS sent FROM daily_revenue_by_bu GROUP BY ALL
), invoices AS (
    SELECT report_date, business_unit_l2, ifnull(sum(line_revenue), 0) AS billed FROM fact_invoice_line GROUP BY ALL
)
SELECT report_date, business_unit_l2,
       CAST(ifnull(sent, 0) AS DECIMAL(28, 2)) AS snapshot_revenue,
       CAST(ifnull(billed, 0) AS DECIMAL(28, 2)) AS invoice_revenue,
       CAST(snapshot_revenue - invoice_revenue AS DECIMAL(28, 2)) AS gap,
       CASE WHEN sent IS NULL THEN 'no_snapshot' WHEN billed IS NULL THEN 'no_invoices'
            WHEN gap <> 0 THEN 'differs' ELSE 'ok' END AS verdict
FROM feed FULL JOIN invoices USING (report_date, business_unit_l2)
WHERE report_date >= DATE '2024-04-01' AND trim(business_unit_l2, ' ') <> ''
