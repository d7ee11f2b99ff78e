-- uses: ops_rows
SELECT tab_key, range_name, CAST(date_trunc(range_name, report_date) AS DATE) AS period_start,
       CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue,
       sum(otd_on_time) / nullif(sum(otd_shipped), 0) AS otd,
       sum(remake_shipped - lab_faults) / nullif(sum(remake_shipped), 0) AS quality,
       sum(tat_sum) / nullif(sum(tat_cases), 0) AS tat
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS range_name FROM ops_rows)
WHERE report_date >= DATE '2024-04-01'
GROUP BY ALL
