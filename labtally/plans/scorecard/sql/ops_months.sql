-- The ops profile's cards per tab and month.
-- uses: ops_rows
SELECT tab_key, month_start,
       CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue,
       sum(otd_on_time) / nullif(sum(otd_shipped), 0) AS otd,
       sum(remake_shipped - lab_faults) / nullif(sum(remake_shipped), 0) AS quality,
       sum(tat_sum) / nullif(sum(tat_cases), 0) AS tat
FROM ops_rows
GROUP BY ALL
