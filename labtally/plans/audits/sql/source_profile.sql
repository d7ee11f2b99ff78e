WITH profiled AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('fact_case_shipped', ['business_unit_l1', 'business_unit_l2', 'case_number', 'account_id']),
        ('fact_invoice_line', ['business_unit_l1', 'business_unit_l2', 'case_number']),
        ('line_items', ['product_number']),
        ('cases', ['case_number', 'analog_digital']),
        ('accounts', ['account_number', 'market_segment']),
        ('dim_product', ['business_unit_l1', 'business_unit_l2', 'product_id'])
    ) AS tables(table_name, names)
), all_rows AS (
    SELECT 'fact_case_shipped' AS table_name, * FROM fact_case_shipped
    UNION ALL BY NAME SELECT 'fact_invoice_line' AS table_name, * FROM fact_invoice_line
    UNION ALL BY NAME SELECT 'line_items' AS table_name, * FROM line_items
    UNION ALL BY NAME SELECT 'cases' AS table_name, * FROM cases
    UNION ALL BY NAME SELECT 'accounts' AS table_name, * FROM accounts
    UNION ALL BY NAME SELECT 'dim_product' AS table_name, * FROM dim_product
), frequencies AS (
    SELECT table_name, column_name, stored, trim(stored, ' ') AS trimmed, count(*) AS n
    FROM all_rows UNPIVOT INCLUDE NULLS (stored FOR column_name IN (
        business_unit_l1, business_unit_l2, case_number, account_id, product_number, product_id,
        analog_digital, account_number, market_segment
    ))
    GROUP BY ALL
)
SELECT table_name, column_name,
       CAST(ifnull(sum(n), 0) AS BIGINT) AS row_count,
       CAST(ifnull(sum(n) FILTER (stored IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(ifnull(sum(n) FILTER (trimmed = ''), 0) AS BIGINT) AS empty_rows,
       CAST(ifnull(sum(n) FILTER (trimmed <> '' AND trimmed <> stored), 0) AS BIGINT) AS padded_rows,
       count(stored) AS distinct_stored,
       count(DISTINCT trimmed) AS distinct_trimmed,
       ifnull(max(n) FILTER (stored IS NOT NULL), 0) AS top_value_rows
FROM profiled LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY ALL
