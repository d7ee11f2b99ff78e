SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start,
       count(*) AS rows_before,
       count(DISTINCT loaded_at < TIMESTAMPTZ '2026-06-01 00:00:00+00') AS folders_before,
       count(*) AS rows_after,
       CAST(1 AS BIGINT) AS folders_after
FROM fact_case_shipped
WHERE report_date >= DATE '2024-04-01' AND trim(concat(business_unit_l1, business_unit_l2), ' ') <> ''
GROUP BY ALL
