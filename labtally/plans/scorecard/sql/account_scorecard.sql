-- uses: counted_shipments
WITH quarters AS (
    SELECT CAST(date_trunc('quarter', report_date) AS DATE) AS quarter_start,
           nullif(trim(account_id, ' '), '') AS account_id,
           count(DISTINCT case_day) FILTER (is_delivery) AS shipped,
           count(DISTINCT case_day) FILTER (is_delivery AND is_on_time_delivery) AS on_time,
           count(DISTINCT case_day) AS named,
           count(DISTINCT case_day) FILTER (is_remake) AS remakes,
           count(DISTINCT case_day) FILTER (is_remake AND contains(lower(remake_fault), 'lab')) AS lab_faults,
           count(DISTINCT case_day) FILTER (tat_business_days IS NOT NULL) AS timed,
           sum(tat_business_days) AS tat_sum
    FROM (
        SELECT *, if(case_number IS NULL, NULL, (report_date, business_unit_l1, business_unit_l2, case_number))
                      AS case_day
        FROM counted_shipments
    )
    GROUP BY ALL
)
SELECT quarter_start, account_id, shipped, remakes,
       on_time / nullif(shipped, 0) AS otd,
       (named - lab_faults) / nullif(named, 0) AS quality,
       tat_sum / nullif(timed, 0) AS tat,
       if(100 * on_time < 92 * shipped, 1, 0) + if(100 * lab_faults > 5 * named, 1, 0)
           + if(timed > 0 AND tat_sum > 5 * timed, 1, 0) AS standards_missed
FROM quarters
