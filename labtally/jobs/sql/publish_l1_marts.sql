-- uses: l1_scorecard, remake_daily_l2_ops
SELECT *, 1 - lab_faults / nullif(quality_shipped, 0) AS quality
FROM l1_scorecard
LEFT JOIN (
    SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, business_unit_l1,
           CAST(sum(shipped_case_count) AS BIGINT) AS quality_shipped,
           CAST(sum(lab_fault_remake_count) AS BIGINT) AS lab_faults
    FROM remake_daily_l2_ops
    GROUP BY ALL
) USING (month_start, business_unit_l1)
