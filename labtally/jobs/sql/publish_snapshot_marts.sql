-- uses: snapshot_months
SELECT month_start, tab_key, tab_pos, revenue, quality, otd, tat, bookings
FROM (FROM bu_tabs, (SELECT DISTINCT month_start FROM snapshot_months WHERE month_start IS NOT NULL))
LEFT JOIN snapshot_months USING (month_start, tab_key)
