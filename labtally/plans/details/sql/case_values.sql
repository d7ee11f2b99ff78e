-- The exact, sorted case values that approx_case_value_quantiles summarises.
-- uses: tab_units
SELECT tab_key, quarter_start, list(value ORDER BY value) AS sorted_values
FROM (
    SELECT tab_key, CAST(date_trunc('quarter', report_date) AS DATE) AS quarter_start, case_number,
           sum(line_revenue) AS value
    FROM fact_invoice_line JOIN tab_units USING (business_unit_l2)
    WHERE report_date >= DATE '2024-04-01' AND line_revenue IS NOT NULL AND trim(case_number, ' ') <> ''
    GROUP BY ALL
)
GROUP BY ALL
