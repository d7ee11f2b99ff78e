-- uses: bu_scorecard
SELECT tab_key, unnest(['revenue', 'otd', 'quality', 'tat']) AS metric,
       unnest([revenue, otd, quality, NULL]) AS metric_value, unnest([true, true, true, false]) AS source_ok
FROM bu_scorecard
