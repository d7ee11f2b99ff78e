-- The true counts that approx_distinct_cases estimates.
-- uses: counted_shipments, tab_units
SELECT tab_key, range_name, CAST(date_trunc(range_name, report_date) AS DATE) AS period_start, count(*) AS row_count,
       count(DISTINCT case_number) AS case_count, count(DISTINCT nullif(trim(account_id, ' '), '')) AS account_count
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS range_name FROM counted_shipments WHERE is_delivery)
JOIN tab_units USING (business_unit_l2)
GROUP BY ALL
