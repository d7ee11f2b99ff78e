-- uses: snapshot_months
SELECT tab_key, tab_pos, revenue, quality, otd, tat, bookings
FROM bu_tabs LEFT JOIN (SELECT * FROM snapshot_months WHERE month_start = DATE '2026-05-01') USING (tab_key)
ORDER BY tab_pos
