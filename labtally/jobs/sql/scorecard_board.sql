-- uses: ops_fractions, standards
WITH cells AS (
    SELECT *, CAST(date_trunc(range_name, DATE '2026-06-09') AS DATE) AS start_date,
           if(metric = 'revenue' OR range_name IN ('day', 'week'), DATE '2026-06-09', DATE '2026-06-08') AS end_date
    FROM (
        SELECT *, unnest(['revenue', 'otd', 'quality', 'tat']) AS metric
        FROM (SELECT tab_key, unnest(['day', 'week', 'month', 'quarter', 'year']) AS range_name FROM bu_tabs)
    )
), figures AS (
    SELECT cells.*, sum(top) AS top, CAST(if(cells.metric = 'revenue', 1, nullif(sum(bottom), 0)) AS BIGINT) AS bottom
    FROM cells
    LEFT JOIN ops_fractions AS days
        ON days.tab_key = cells.tab_key AND days.metric = cells.metric AND report_date BETWEEN start_date AND end_date
    GROUP BY cells.tab_key, range_name, cells.metric, start_date, end_date
)
SELECT tab_key, range_name, metric, start_date, end_date, top / bottom AS metric_value,
       coalesce(target_value, standard) AS cut_point,
       CASE (top - cut_point * bottom) * direction >= 0 WHEN true THEN 'good' WHEN false THEN 'bad' END AS status
FROM figures JOIN standards USING (metric) LEFT JOIN bu_targets USING (tab_key, metric, range_name)
