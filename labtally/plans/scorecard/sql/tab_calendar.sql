-- Every tab on every day from the date floor through the as-of date, with the weekday before it.
SELECT tab_key, day, day - CASE isodow(day) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS weekday_before
FROM (
    SELECT tab_key, CAST(unnest(generate_series(DATE '2024-04-01', DATE '2026-06-09', INTERVAL 1 DAY)) AS DATE) AS day
    FROM bu_tabs
)
