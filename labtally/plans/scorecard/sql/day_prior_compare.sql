-- uses: tab_calendar, ops_fractions
WITH figures AS (
    SELECT tab_key, metric, report_date, top / if(metric = 'revenue', 1, nullif(bottom, 0)) AS figure FROM ops_fractions
), cells AS (
    SELECT tab_key, day, weekday_before, unnest(['revenue', 'otd', 'quality', 'tat']) AS metric
    FROM tab_calendar
    WHERE isodow(day) <= 5 AND day > DATE '2024-04-01'
)
SELECT tab_key, day AS report_date, metric, weekday_before AS prior_date, metric_value, prior_value,
       metric_value - prior_value AS delta
FROM cells
LEFT JOIN figures AS own(tab_key, metric, day, metric_value) USING (tab_key, metric, day)
LEFT JOIN figures AS earlier(tab_key, metric, weekday_before, prior_value) USING (tab_key, metric, weekday_before)
