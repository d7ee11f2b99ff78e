-- uses: ops_fractions, bookings_daily_l2, tab_units, standards
WITH days AS (
    SELECT tab_key, report_date, metric, top, bottom FROM ops_fractions
    UNION ALL
    SELECT tab_key, report_date, 'bookings', bookings, NULL
    FROM bookings_daily_l2 JOIN tab_units USING (business_unit_l2)
), cells AS (
    SELECT *, metric IN ('revenue', 'bookings') AS is_money,
           CAST(date_trunc(range_name, DATE '2026-06-09') AS DATE) AS start_date,
           if(is_money OR range_name IN ('day', 'week'), DATE '2026-06-09', DATE '2026-06-08') AS end_date
    FROM (SELECT tab_key, unnest(['day', 'week', 'month', 'quarter', 'year']) AS range_name FROM bu_tabs), standards
), figures AS (
    SELECT cells.*, sum(top) AS top, CAST(if(any_value(is_money), 1, nullif(sum(bottom), 0)) AS BIGINT) AS bottom
    FROM cells
    LEFT JOIN days
        ON days.tab_key = cells.tab_key AND days.metric = cells.metric AND report_date BETWEEN start_date AND end_date
    GROUP BY ALL
), served AS (
    SELECT *, NOT list_contains(blanked, metric) AS source_ok
    FROM figures, (VALUES ('none', []), ('bookings', ['bookings']), ('remake', ['quality', 'remake']))
        AS losses(lost_mart, blanked)
)
SELECT lost_mart, tab_key, range_name, metric, start_date, end_date, if(source_ok, top / bottom, NULL) AS metric_value,
       coalesce(target_value, standard) AS cut_point,
       CASE if(source_ok, (top - cut_point * bottom) * direction >= 0, NULL)
           WHEN true THEN 'good' WHEN false THEN 'bad'
       END AS status,
       source_ok
FROM served LEFT JOIN bu_targets USING (tab_key, metric, range_name)
