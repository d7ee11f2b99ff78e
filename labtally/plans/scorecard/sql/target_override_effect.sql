-- uses: ops_fractions, standards
SELECT tab_key, month_start, metric, top / bottom AS metric_value,
       coalesce(target_value, standard) AS cut_point,
       if((top - standard * bottom) * direction >= 0, 'good', 'bad') AS standard_status,
       if((top - cut_point * bottom) * direction >= 0, 'good', 'bad') AS status,
       standard_status <> status AS flipped
FROM (
    SELECT tab_key, month_start, metric, sum(top) AS top, CAST(sum(bottom) AS BIGINT) AS bottom
    FROM ops_fractions GROUP BY ALL
)
JOIN standards USING (metric)
LEFT JOIN (SELECT * FROM bu_targets WHERE range_name = 'month') USING (tab_key, metric)
WHERE bottom > 0
