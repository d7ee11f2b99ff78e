-- The marts are built in full twice: from the first load, and from all rows.
-- uses: parent_shipments, parent_invoice_lines, case_flags
WITH builds(is_new, cutoff) AS (
    VALUES (false, TIMESTAMPTZ '2026-06-01 00:00:00+00'), (true, TIMESTAMPTZ 'infinity')
), corrected AS (
    SELECT is_new, case_number, arg_max_null(analog_digital, change_id) AS analog_digital
    FROM builds JOIN case_flag_changes ON loaded_at < cutoff
    GROUP BY ALL
), flags AS (
    FROM (SELECT is_new, case_flags.* FROM builds, case_flags) ANTI JOIN corrected USING (is_new, case_number)
    UNION ALL FROM corrected
), shipments AS (
    SELECT *, if(is_remake, case_number, NULL) AS remade
    FROM builds JOIN parent_shipments ON loaded_at < cutoff LEFT JOIN flags USING (is_new, case_number)
), lines AS (
    FROM builds JOIN parent_invoice_lines ON loaded_at < cutoff LEFT JOIN flags USING (is_new, case_number)
), marts AS (
    SELECT is_new, report_date, business_unit_l1, business_unit_l2, analog_digital,
           CAST(count(DISTINCT case_number) AS DECIMAL(18, 0)) AS shipped_case_count,
           CAST(count(DISTINCT case_number) FILTER (is_on_time_delivery) AS DECIMAL(18, 0)) AS on_time_case_count,
           CAST(count(DISTINCT remade) AS DECIMAL(18, 0)) AS remake_case_count,
           CAST(count(DISTINCT remade) FILTER (remake_fault = 'Lab Fault') AS DECIMAL(18, 0)) AS lab_fault_remake_count,
           avg(tat_business_days) AS avg_tat_business_days
    FROM shipments GROUP BY ALL
    UNION ALL BY NAME
    SELECT is_new, report_date, business_unit_l1, business_unit_l2, analog_digital,
           CAST(sum(line_revenue) AS DECIMAL(28, 2)) AS revenue
    FROM lines GROUP BY ALL
    UNION ALL BY NAME
    SELECT is_new, received_date AS report_date, business_unit_l1, business_unit_l2, analog_digital,
           CAST(sum(line_revenue) AS DECIMAL(28, 2)) AS bookings
    FROM lines GROUP BY ALL
), side_by_side AS (
    SELECT is_new, struct_pack(report_date, business_unit_l1, business_unit_l2, analog_digital) AS labels,
           {
               shipped_case_count: max(shipped_case_count), on_time_case_count: max(on_time_case_count),
               remake_case_count: max(remake_case_count), lab_fault_remake_count: max(lab_fault_remake_count),
               avg_tat_business_days: max(avg_tat_business_days), revenue: max(revenue), bookings: max(bookings)
           } AS measures
    FROM marts
    WHERE report_date >= DATE '2024-04-01'
    GROUP BY ALL
)
SELECT unnest(labels), unnest(later.measures),
       CASE
           WHEN earlier.is_new IS NULL THEN 'inserted'
           WHEN later.is_new IS NULL THEN 'deleted'
           WHEN earlier.measures IS DISTINCT FROM later.measures THEN 'updated'
           ELSE 'kept'
       END AS change_kind
FROM (FROM side_by_side WHERE NOT is_new) AS earlier FULL JOIN (FROM side_by_side WHERE is_new) AS later USING (labels)
