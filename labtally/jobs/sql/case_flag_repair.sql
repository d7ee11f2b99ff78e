SELECT case_number, if(count(DISTINCT analog_digital) = 1, any_value(analog_digital), NULL) AS analog_digital,
       count(DISTINCT analog_digital) >= 2 AS has_conflict, count(*) AS source_rows
FROM cases
WHERE case_number IS NOT NULL
GROUP BY case_number
