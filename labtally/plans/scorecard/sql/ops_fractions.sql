-- Each card's numerator and divisor per tab and day; revenue has no divisor.
-- uses: ops_rows
SELECT tab_key, report_date, month_start, metric, sum(top) AS top, sum(bottom) AS bottom
FROM ops_rows, LATERAL (VALUES
    ('revenue', revenue, NULL),
    ('otd', otd_on_time, otd_shipped),
    ('quality', remake_shipped - lab_faults, remake_shipped),
    ('tat', tat_sum, tat_cases),
    ('remake', remakes, remake_shipped)
) AS card(metric, top, bottom)
GROUP BY ALL
