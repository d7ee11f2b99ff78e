-- uses: ops_fractions, standards
WITH working_days AS (
    SELECT day AS as_of, lag(day) OVER (ORDER BY day) AS prior_date
    FROM (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2026-06-09', INTERVAL 1 DAY)) AS DATE) AS day)
    ANTI JOIN holidays ON day = holiday_date
    WHERE isodow(day) <= 5
    QUALIFY as_of >= DATE '2024-04-02'
), cells AS (
    SELECT *, CAST(date_trunc(range_name, as_of) AS DATE) AS start_date,
           if(metric = 'revenue' OR range_name IN ('day', 'week'), as_of, prior_date) AS end_date
    FROM (SELECT tab_key, unnest(['day', 'week', 'month', 'quarter', 'year']) AS range_name FROM bu_tabs),
         standards, working_days
    WHERE metric IN ('revenue', 'otd', 'quality', 'tat')
), days AS (
    SELECT *, CAST(date_trunc(range_name, report_date) AS DATE) AS start_date
    FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS range_name FROM ops_fractions)
), figures AS (
    SELECT cells.*, sum(top) FILTER (report_date <= end_date) AS top,
           CAST(nullif(sum(bottom) FILTER (report_date <= end_date), 0) AS BIGINT) AS cases
    FROM cells LEFT JOIN days USING (tab_key, metric, range_name, start_date)
    GROUP BY ALL
), days_before AS (
    SELECT tab_key, metric, range_name, report_date AS prior_date,
           top / if(metric = 'revenue', 1, nullif(bottom, 0)) AS prior_value
    FROM days
    WHERE range_name = 'day'
)
SELECT as_of, tab_key, range_name, metric, start_date, end_date, top / bottom AS metric_value,
       coalesce(target_value, standard) AS cut_point,
       CASE (top - cut_point * bottom) * direction >= 0 WHEN true THEN 'good' WHEN false THEN 'bad' END AS status,
       prior_date, prior_value, metric_value - prior_value AS delta
FROM (SELECT *, if(metric = 'revenue', 1, cases) AS bottom FROM figures)
LEFT JOIN days_before USING (tab_key, metric, range_name, prior_date)
LEFT JOIN bu_targets USING (tab_key, metric, range_name)
