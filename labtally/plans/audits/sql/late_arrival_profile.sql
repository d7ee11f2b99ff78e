WITH lags AS (
    SELECT *, CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) - day AS lag
    FROM (
        SELECT 'fact_case_shipped' AS table_name, report_date AS day, loaded_at FROM fact_case_shipped
        UNION ALL SELECT 'fact_invoice_line', report_date, loaded_at FROM fact_invoice_line
        UNION ALL SELECT 'line_items', received_date, loaded_at FROM line_items
    )
)
SELECT table_name,
       CASE WHEN day IS NULL THEN 'undated' WHEN lag < 0 THEN 'early' WHEN lag = 0 THEN 'same_day'
            WHEN lag <= 7 THEN 'within_week' WHEN lag <= 31 THEN 'within_month' ELSE 'later' END AS lag_band,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS row_share,
       count(DISTINCT day) AS days_touched,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lags
GROUP BY table_name, lag_band
