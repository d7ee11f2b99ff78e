-- uses: case_ledger
WITH spans AS (
    SELECT first_received AS opens, if(first_shipped < first_received, first_received, first_shipped) AS closes,
           count(*) AS n, sum(booked) AS booked
    FROM case_ledger
    WHERE first_received IS NOT NULL
    GROUP BY ALL
)
SELECT day AS report_date,
       CAST(sum(if(opens = day, n, 0)) AS BIGINT) AS received,
       CAST(sum(if(closes = day, n, 0)) AS BIGINT) AS shipped,
       CAST(sum(if(closes <= day, 0, n)) AS BIGINT) AS open_cases,
       CAST(sum(if(closes <= day, 0, booked)) AS DECIMAL(28, 2)) AS open_value
FROM (SELECT opens AS day FROM spans UNION SELECT closes FROM spans)
JOIN spans ON opens <= day
GROUP BY day
