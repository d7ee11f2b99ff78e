-- uses: ops_fractions, standards
SELECT tab_key, report_date, metric, top / bottom AS metric_value, CAST(bottom AS BIGINT) AS case_count,
       coalesce(target_value, standard) AS cut_point,
       if((top - cut_point * case_count) * direction >= 0, 'good', 'bad') AS status
FROM ops_fractions
JOIN standards USING (metric)
LEFT JOIN (SELECT * FROM bu_targets WHERE range_name = 'month') USING (tab_key, metric)
WHERE bottom > 0
