-- uses: remake_daily_l2_ops, tab_units
SELECT tab_key, CAST(date_trunc('month', report_date) AS DATE) AS month_start,
       CAST(sum(shipped_case_count) AS BIGINT) AS shipped,
       CAST(sum(remake_case_count) AS BIGINT) AS remakes,
       CAST(sum(lab_fault_remake_count) AS BIGINT) AS lab_faults,
       (shipped - lab_faults) / nullif(shipped, 0) AS quality_shipped,
       (remakes - lab_faults) / nullif(remakes, 0) AS quality_remakes
FROM remake_daily_l2_ops JOIN tab_units USING (business_unit_l2)
GROUP BY tab_key, month_start
