-- uses: remake_daily_l2_ops
WITH units AS (
    SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, business_unit_l2,
           CAST(sum(remake_case_count) AS BIGINT) AS remakes,
           CAST(sum(lab_fault_remake_count) AS BIGINT) AS lab_faults
    FROM remake_daily_l2_ops
    GROUP BY ALL
)
SELECT own.*, own.lab_faults / own.remakes AS lab_share,
       sum(rest.lab_faults) / nullif(sum(rest.remakes), 0) AS rest_share,
       CAST(1 + count(*) FILTER (rest.lab_faults * own.remakes > own.lab_faults * rest.remakes) AS INTEGER)
           AS share_rank
FROM units AS own
LEFT JOIN units AS rest ON rest.month_start = own.month_start AND rest.business_unit_l2 <> own.business_unit_l2
WHERE own.remakes > 0
GROUP BY ALL
