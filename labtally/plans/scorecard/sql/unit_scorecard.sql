-- uses: ops_rows
SELECT business_unit_l2, CAST(sum(otd_shipped) AS BIGINT) AS shipped,
       CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue,
       sum(otd_on_time) / nullif(sum(otd_shipped), 0) AS otd,
       sum(remake_shipped - lab_faults) / nullif(sum(remake_shipped), 0) AS quality,
       sum(tat_sum) / nullif(sum(tat_cases), 0) AS tat
FROM ops_rows
WHERE tab_key = 'all' AND month_start = DATE '2026-05-01'
GROUP BY ALL
