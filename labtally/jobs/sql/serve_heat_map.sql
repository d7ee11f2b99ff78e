-- uses: ops_fractions, standards, tab_calendar
SELECT tab_key, report_date, metric, top / nullif(bottom, 0) AS metric_value,
       CAST(ifnull(bottom, 0) AS BIGINT) AS case_count, coalesce(target_value, standard) AS cut_point,
       if(case_count = 0, NULL, if((top - cut_point * case_count) * direction >= 0, 'good', 'bad')) AS status
FROM (
    SELECT tab_key, day AS report_date, unnest(['otd', 'quality', 'tat', 'remake']) AS metric
    FROM tab_calendar
    WHERE day BETWEEN DATE '2026-01-01' AND DATE '2026-06-08'
)
JOIN standards USING (metric)
LEFT JOIN ops_fractions USING (tab_key, report_date, metric)
LEFT JOIN (SELECT * FROM bu_targets WHERE range_name = 'year') USING (tab_key, metric)
