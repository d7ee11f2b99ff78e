WITH copies AS (
    SELECT 'line_items' AS table_name, received_date AS day, ifnull(price_net, 0) AS money, n
    FROM (SELECT *, count(*) AS n FROM line_items GROUP BY ALL)
    UNION ALL
    SELECT 'fact_invoice_line', report_date, ifnull(line_revenue, 0), n
    FROM (SELECT *, count(*) AS n FROM fact_invoice_line GROUP BY ALL)
)
SELECT table_name, CAST(date_trunc('month', day) AS DATE) AS month_start,
       CAST(sum(n) AS BIGINT) AS row_count,
       CAST(sum(n - 1) AS BIGINT) AS surplus_rows,
       CAST(sum(money * n) AS DECIMAL(28, 2)) AS amount,
       CAST(sum(money * (n - 1)) AS DECIMAL(28, 2)) AS surplus_amount
FROM copies
GROUP BY ALL
