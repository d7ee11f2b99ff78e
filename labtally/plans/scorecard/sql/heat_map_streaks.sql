-- uses: heat_map
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY tab_key, metric ORDER BY report_date)
               - row_number() OVER (PARTITION BY tab_key, metric, status ORDER BY report_date) AS run,
           max(report_date) OVER (PARTITION BY tab_key, metric) AS latest
    FROM heat_map
)
SELECT tab_key, metric, min(report_date) AS start_date, max(report_date) AS end_date,
       CAST(count(*) AS INTEGER) AS bad_days,
       if(metric IN ('otd', 'quality'), min(metric_value), max(metric_value)) AS worst_value,
       max(report_date) = max(latest) AS ongoing
FROM numbered
WHERE status = 'bad'
GROUP BY tab_key, metric, run
