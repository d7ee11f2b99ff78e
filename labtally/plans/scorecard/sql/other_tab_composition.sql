-- uses: ops_rows
SELECT month_start, business_unit_l2, revenue,
       revenue / nullif(sum(revenue) OVER (PARTITION BY month_start), 0) AS revenue_share,
       shipped, revenue IS NOT NULL AND shipped = 0 AS revenue_only
FROM (
    SELECT month_start, business_unit_l2, CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue,
           CAST(ifnull(sum(otd_shipped), 0) AS BIGINT) AS shipped
    FROM ops_rows
    WHERE tab_key = 'other' AND report_date >= DATE '2024-04-01' AND (from_feed OR otd_shipped IS NOT NULL)
    GROUP BY ALL
)
