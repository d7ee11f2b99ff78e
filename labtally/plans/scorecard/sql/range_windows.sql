WITH days AS (
    SELECT DISTINCT report_date AS as_of,
           report_date - CASE isodow(report_date) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS last_business_day
    FROM fact_case_shipped
    WHERE report_date >= DATE '2024-04-01'
), bounds AS (
    SELECT as_of, range_name, last_business_day, CAST(date_trunc(range_name, as_of) AS DATE) AS start_date,
           as_of AS revenue_end, if(range_name IN ('day', 'week'), as_of, last_business_day) AS ratio_end
    FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS range_name FROM days)
    UNION ALL
    SELECT as_of, 'prior_month', last_business_day, CAST(date_trunc('month', closed) AS DATE), closed, closed
    FROM (SELECT *, CAST(date_trunc('month', as_of) AS DATE) - 1 AS closed FROM days)
)
SELECT *, CAST(len([d FOR d IN range(start_date, ratio_end + 1, INTERVAL 1 DAY) IF isodow(d) <= 5]) AS INTEGER)
              AS working_days
FROM bounds
