-- uses: counted_shipments
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start,
       count(*) AS row_count,
       count(DISTINCT case_number) AS distinct_cases,
       count(DISTINCT (report_date, case_number)) FILTER (named) AS by_day,
       count(DISTINCT (report_date, business_unit_l1, case_number)) FILTER (named) AS by_day_l1,
       count(DISTINCT (report_date, business_unit_l1, business_unit_l2, case_number)) FILTER (named) AS by_day_unit,
       count(DISTINCT (report_date, business_unit_l1, business_unit_l2, case_number)) FILTER (is_delivery)
           AS otd_shipped
FROM (SELECT *, case_number IS NOT NULL AS named FROM counted_shipments)
GROUP BY ALL
