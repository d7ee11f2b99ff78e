-- uses: counted_shipments, tab_units
WITH months AS (
    SELECT tab_key, CAST(date_trunc('month', report_date) AS DATE) AS month_start, count(*) AS row_count,
           list(tat_business_days ORDER BY tat_business_days) AS days,
           count(*) FILTER (tat_business_days <= 5) / count(*) AS within_standard
    FROM counted_shipments JOIN tab_units USING (business_unit_l2)
    WHERE tat_business_days IS NOT NULL
    GROUP BY ALL
)
SELECT tab_key, month_start, row_count,
       days[(50 * row_count + 99) // 100] AS p50,
       days[(90 * row_count + 99) // 100] AS p90,
       days[(99 * row_count + 99) // 100] AS p99,
       days[row_count] AS max_tat, within_standard
FROM months
