-- uses: counted_shipments, tab_units
WITH shipments AS (
    SELECT *, if(case_number IS NULL, NULL, (report_date, business_unit_l1, business_unit_l2, case_number)) AS case_day
    FROM counted_shipments JOIN tab_units USING (business_unit_l2)
), cards AS (
    SELECT tab_key, CAST(date_trunc('month', report_date) AS DATE) AS month_start, at_close, [
        count(DISTINCT case_day) FILTER (is_delivery AND is_on_time_delivery)
            / nullif(count(DISTINCT case_day) FILTER (is_delivery), 0),
        (count(DISTINCT case_day) - count(DISTINCT case_day) FILTER (is_remake AND lower(remake_fault) LIKE '%lab%'))
            / nullif(count(DISTINCT case_day), 0),
        sum(tat_business_days) / nullif(count(DISTINCT case_day) FILTER (tat_business_days IS NOT NULL), 0)
    ] AS figures
    FROM (
        SELECT *, false AS at_close FROM shipments
        UNION ALL SELECT *, true FROM shipments WHERE make_timestamp(epoch_us(loaded_at)) < last_day(report_date) + 1
    )
    GROUP BY ALL
)
SELECT *, value_now - value_at_close AS drift
FROM (
    SELECT tab_key, month_start, unnest(['otd', 'quality', 'tat']) AS metric,
           unnest(any_value(figures) FILTER (at_close)) AS value_at_close,
           unnest(any_value(figures) FILTER (NOT at_close)) AS value_now
    FROM cards
    GROUP BY tab_key, month_start
)
