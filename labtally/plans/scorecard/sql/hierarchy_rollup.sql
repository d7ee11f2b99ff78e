-- uses: ops_rows
WITH units AS (
    SELECT * FROM ops_rows WHERE tab_key = 'all' AND report_date >= DATE '2024-04-01'
)
SELECT month_start, rollup_level, business_unit_l1, business_unit_l2,
       CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(otd_shipped) AS BIGINT) AS shipped,
       sum(otd_on_time) / nullif(sum(otd_shipped), 0) AS otd,
       sum(remake_shipped - lab_faults) / nullif(sum(remake_shipped), 0) AS quality,
       sum(tat_sum) / nullif(sum(tat_cases), 0) AS tat
FROM (
    SELECT *, 'l2' AS rollup_level FROM units
    UNION ALL BY NAME SELECT * EXCLUDE (business_unit_l2), 'l1' AS rollup_level FROM units
    UNION ALL BY NAME SELECT * EXCLUDE (business_unit_l1, business_unit_l2), 'all' AS rollup_level FROM units
)
GROUP BY ALL
