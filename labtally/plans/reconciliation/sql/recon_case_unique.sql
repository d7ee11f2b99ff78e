-- uses: parent_invoice_lines
WITH masters AS (
    SELECT case_number, count(DISTINCT [analog_digital]) AS flag_count, count(*) AS case_rows FROM cases GROUP BY ALL
), billed AS (
    SELECT case_number, sum(line_revenue) AS amount
    FROM parent_invoice_lines
    WHERE report_date >= DATE '2024-04-01'
    GROUP BY ALL
)
SELECT masters.*, CAST(ifnull(amount, 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(revenue * (flag_count - 1) AS DECIMAL(28, 2)) AS excess_revenue
FROM masters LEFT JOIN billed USING (case_number)
WHERE case_number IS NOT NULL AND flag_count >= 2
