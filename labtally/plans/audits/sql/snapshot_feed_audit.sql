WITH sent AS (
    SELECT 'daily_revenue_by_bu' AS table_name, *,
           revenue IS NULL OR invoice_count IS NULL OR line_count IS NULL OR qualifying_units IS NULL AS gappy
    FROM daily_revenue_by_bu
    UNION ALL BY NAME SELECT 'daily_revenue_l2' AS table_name, *, revenue IS NULL AS gappy FROM daily_revenue_l2
    UNION ALL BY NAME
    SELECT 'otd_daily_l2' AS table_name, *, shipped_case_count IS NULL OR on_time_case_count IS NULL AS gappy
    FROM otd_daily_l2
    UNION ALL BY NAME
    SELECT 'tat_daily_l2' AS table_name, *, case_count IS NULL OR tat_sum IS NULL AS gappy FROM tat_daily_l2
), nights AS (
    SELECT unnest(['daily_revenue_by_bu', 'daily_revenue_l2', 'otd_daily_l2', 'tat_daily_l2']) AS table_name,
           report_date
    FROM (SELECT DISTINCT report_date FROM sent)
)
SELECT nights.*, count(gappy) AS row_count, count(DISTINCT location_id) AS locations,
       row_count - count(DISTINCT (location_id, business_unit_l1, business_unit_l2)) FILTER (gappy IS NOT NULL)
           AS surplus_rows,
       count(*) FILTER (gappy) AS incomplete_rows,
       CASE WHEN row_count = 0 THEN 'missing' WHEN surplus_rows > 0 THEN 'repeated'
            WHEN incomplete_rows > 0 THEN 'incomplete' ELSE 'ok' END AS verdict
FROM nights
LEFT JOIN sent ON sent.table_name = nights.table_name AND sent.report_date IS NOT DISTINCT FROM nights.report_date
GROUP BY nights.table_name, nights.report_date
