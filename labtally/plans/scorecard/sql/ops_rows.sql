-- The daily rows of the ops profile under each tab that holds them.
-- uses: case_mart_rows, tab_units
SELECT *, CAST(date_trunc('month', report_date) AS DATE) AS month_start
FROM (
    SELECT * FROM case_mart_rows
    UNION ALL BY NAME
    SELECT report_date, business_unit_l1, business_unit_l2, revenue, true AS from_feed FROM daily_revenue_by_bu
)
JOIN tab_units USING (business_unit_l2)
