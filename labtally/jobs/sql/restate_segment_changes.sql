-- uses: otd_daily_l2_ops
WITH known_universities AS (
    SELECT trim(account_number, ' ') AS account
    FROM accounts
    WHERE lower(trim(market_segment, ' ')) = 'university' AND loaded_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
), earlier AS (
    SELECT report_date, business_unit_l1, business_unit_l2,
           CAST(count(DISTINCT case_number) AS INTEGER) AS old_shipped,
           CAST(count(DISTINCT if(is_on_time_delivery, case_number, NULL)) AS INTEGER) AS old_on_time
    FROM fact_case_shipped ANTI JOIN known_universities ON account = trim(account_id, ' ')
    WHERE is_shipped_case AND report_date >= DATE '2024-04-01'
      AND trim(case_number, ' ') <> '' AND trim(business_unit_l2, ' ') <> ''
    GROUP BY ALL
)
SELECT earlier.*, shipped_case_count AS new_shipped, on_time_case_count AS new_on_time,
       if(new_shipped IS NULL, 'deleted', 'updated') AS change_kind
FROM earlier
LEFT JOIN otd_daily_l2_ops AS later
    ON later.report_date = earlier.report_date AND later.business_unit_l2 = earlier.business_unit_l2
   AND later.business_unit_l1 IS NOT DISTINCT FROM earlier.business_unit_l1
WHERE new_shipped IS DISTINCT FROM old_shipped OR new_on_time IS DISTINCT FROM old_on_time
