WITH gaps AS (
    SELECT report_date, business_unit_l2,
           if(receipt <= report_date,
              tat_business_days - len([d FOR d IN range(receipt, report_date, INTERVAL 1 DAY) IF isodow(d) <= 5]),
              NULL) AS gap
    FROM fact_case_shipped
    LEFT JOIN (SELECT case_number, min(received_date) AS receipt FROM cases GROUP BY ALL) USING (case_number)
    WHERE report_date >= DATE '2024-04-01' AND tat_business_days IS NOT NULL AND trim(business_unit_l2, ' ') <> ''
)
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, business_unit_l2,
       count(*) AS row_count, count(gap) AS checked_rows, count(*) FILTER (gap = 0) AS equal_rows,
       count(*) FILTER (gap > 0) AS higher_rows, count(*) FILTER (gap < 0) AS lower_rows, avg(gap) AS mean_gap
FROM gaps
GROUP BY ALL
