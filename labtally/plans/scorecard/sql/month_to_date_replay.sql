-- uses: tab_calendar, ops_rows
SELECT tab_key, day AS as_of, weekday_before AS ratio_end,
       CAST(sum(revenue) FILTER (report_date <= day) AS DECIMAL(28, 2)) AS revenue,
       sum(otd_on_time) FILTER (closed) / nullif(sum(otd_shipped) FILTER (closed), 0) AS otd,
       sum(remake_shipped - lab_faults) FILTER (closed) / nullif(sum(remake_shipped) FILTER (closed), 0) AS quality,
       sum(tat_sum) FILTER (closed) / nullif(sum(tat_cases) FILTER (closed), 0) AS tat
FROM (
    SELECT *, report_date <= weekday_before AS closed
    FROM (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month_start FROM tab_calendar)
    LEFT JOIN ops_rows USING (tab_key, month_start)
)
GROUP BY ALL
