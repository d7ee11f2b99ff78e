-- uses: bu_health_l2ad, bu_revenue_l2ad
WITH plain_days AS (
    SELECT report_date, business_unit_l1, business_unit_l2, count(DISTINCT case_number) AS named,
           count(DISTINCT if(is_remake, case_number, NULL)) AS remade
    FROM parent_shipments
    GROUP BY ALL
), months AS (
    SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, business_unit_l2,
           CAST(ifnull(sum(revenue), 0) AS DECIMAL(28, 2)) AS split_revenue,
           CAST(ifnull(sum(line_revenue), 0) AS DECIMAL(28, 2)) AS plain_revenue,
           CAST(ifnull(sum(shipped_case_count), 0) AS BIGINT) AS split_shipped,
           CAST(ifnull(sum(named), 0) AS BIGINT) AS plain_shipped,
           CAST(ifnull(sum(remake_case_count), 0) AS BIGINT) AS split_remakes,
           CAST(ifnull(sum(remade), 0) AS BIGINT) AS plain_remakes
    FROM (
        SELECT * FROM bu_health_l2ad
        UNION ALL BY NAME SELECT * FROM bu_revenue_l2ad
        UNION ALL BY NAME SELECT * FROM plain_days
        UNION ALL BY NAME SELECT * FROM parent_invoice_lines WHERE report_date >= DATE '2024-04-01'
    )
    GROUP BY ALL
)
SELECT *, split_revenue = plain_revenue AND split_shipped = plain_shipped AND split_remakes = plain_remakes AS ok
FROM months
