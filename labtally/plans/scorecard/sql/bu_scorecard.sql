-- uses: ops_months
SELECT tab_key, tab_pos, tab_label, revenue, otd, quality, tat
FROM bu_tabs LEFT JOIN (SELECT * FROM ops_months WHERE month_start = DATE '2026-05-01') USING (tab_key)
ORDER BY tab_pos
