-- uses: ops_rows
SELECT month_start,
       CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(otd_shipped) AS BIGINT) AS shipped,
       CAST(round(10000 * sum(otd_on_time) / nullif(sum(otd_shipped), 0)) / 100 AS DECIMAL(18, 2)) AS otd_pct,
       CAST(round(100 * sum(tat_sum) / nullif(sum(tat_cases), 0)) / 100 AS DECIMAL(18, 2)) AS tat_days,
       CAST(round(10000 * sum(remake_shipped - lab_faults) / nullif(sum(remake_shipped), 0)) / 100 AS DECIMAL(18, 2))
           AS quality_pct
FROM ops_rows
WHERE tab_key = 'all' AND report_date IS NOT NULL
GROUP BY ALL
