-- uses: attributed_lines, tab_units
WITH products AS (
    SELECT tab_key, CAST(date_trunc('month', report_date) AS DATE) AS month_start, product_id,
           CAST(sum(price) AS DECIMAL(28, 2)) AS bookings, count(*) AS line_count
    FROM attributed_lines JOIN tab_units USING (business_unit_l2)
    GROUP BY ALL
)
SELECT tab_key, month_start,
       CAST(row_number() OVER (PARTITION BY tab_key, month_start ORDER BY bookings DESC, product_id) AS INTEGER)
           AS product_rank,
       product_id, bookings, line_count,
       bookings / nullif(sum(bookings) OVER (PARTITION BY tab_key, month_start), 0) AS tab_share
FROM products
QUALIFY product_rank <= 10
