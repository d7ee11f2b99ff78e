-- Each night's board is built in full from the rows delivered by then.
-- uses: attributed_lines, tab_units, standards
WITH nights AS (
    SELECT *, timezone('UTC', CAST(as_of + 1 AS TIMESTAMP)) AS midnight
    FROM (VALUES
        (DATE '2026-06-05', DATE '2026-06-04'),
        (DATE '2026-06-08', DATE '2026-06-05'),
        (DATE '2026-06-09', DATE '2026-06-08')
    ) AS days(as_of, working_day_before)
), counted AS (
    SELECT as_of, shipment.*, if(is_shipped_case AND trim(case_number, ' ') <> '', case_number, NULL) AS delivered,
           if(is_remake, case_number, NULL) AS remade
    FROM nights JOIN fact_case_shipped AS shipment ON loaded_at < midnight
    WHERE report_date >= DATE '2024-04-01'
      AND (as_of = DATE '2026-06-09' OR CAST(timezone('UTC', loaded_at) AS DATE) <> DATE '2026-06-04')
      AND NOT EXISTS (
          FROM accounts
          WHERE trim(account_number, ' ') = trim(account_id, ' ') AND accounts.loaded_at < midnight
            AND lower(trim(market_segment, ' ')) = 'university'
      )
), case_counts AS (
    SELECT as_of, report_date, business_unit_l1, business_unit_l2, count(DISTINCT delivered) AS deliveries,
           count(DISTINCT delivered) FILTER (is_on_time_delivery) AS on_time,
           count(DISTINCT case_number) FILTER (tat_business_days IS NOT NULL) AS timed,
           sum(tat_business_days) AS tat_sum,
           count(DISTINCT case_number) AS shipped, count(DISTINCT remade) AS remakes,
           count(DISTINCT remade) FILTER (contains(lower(remake_fault), 'lab')) AS lab_faults
    FROM counted
    GROUP BY ALL
), days AS (
    SELECT as_of, report_date, business_unit_l2, card.*
    FROM case_counts, LATERAL (VALUES
        ('otd', on_time, deliveries),
        ('quality', shipped - lab_faults, shipped),
        ('tat', CAST(tat_sum AS BIGINT), timed),
        ('remake', remakes, shipped)
    ) AS card(metric, top, bottom)
    UNION ALL SELECT as_of, report_date, business_unit_l2, 'revenue', revenue, NULL FROM nights, daily_revenue_by_bu
    UNION ALL SELECT as_of, report_date, business_unit_l2, 'bookings', price, NULL
    FROM nights JOIN attributed_lines ON loaded_at < midnight
), cells AS (
    SELECT *, metric IN ('revenue', 'bookings') AS is_money, CAST(date_trunc(range_name, as_of) AS DATE) AS start_date,
           if(is_money OR range_name IN ('day', 'week'), as_of, working_day_before) AS end_date
    FROM (SELECT tab_key, unnest(['day', 'week', 'month', 'quarter', 'year']) AS range_name FROM bu_tabs),
         standards, nights
), figures AS (
    SELECT cells.*, sum(top) AS top, CAST(if(any_value(is_money), 1, nullif(sum(bottom), 0)) AS BIGINT) AS bottom
    FROM cells
    LEFT JOIN (FROM days JOIN tab_units USING (business_unit_l2)) AS days
        ON (days.as_of, days.tab_key, days.metric) = (cells.as_of, cells.tab_key, cells.metric)
        AND report_date BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT as_of, tab_key, range_name, metric, start_date, end_date, top / bottom AS metric_value,
       coalesce(target_value, standard) AS cut_point,
       CASE (top - cut_point * bottom) * direction >= 0 WHEN true THEN 'good' WHEN false THEN 'bad' END AS status
FROM figures LEFT JOIN bu_targets USING (tab_key, metric, range_name)
