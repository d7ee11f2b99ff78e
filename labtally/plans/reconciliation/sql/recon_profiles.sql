-- uses: ops_months, snapshot_months
SELECT *, snapshot_value - ops_value AS gap
FROM (
    SELECT tab_key, month_start, unnest(['revenue', 'otd', 'quality', 'tat']) AS metric,
           unnest([ops.revenue, ops.otd, ops.quality, ops.tat]) AS ops_value,
           unnest([feeds.revenue, feeds.otd, feeds.quality, feeds.tat]) AS snapshot_value
    FROM ops_months AS ops FULL JOIN snapshot_months AS feeds USING (tab_key, month_start)
)
WHERE month_start >= DATE '2024-04-01' AND coalesce(ops_value, snapshot_value) IS NOT NULL
