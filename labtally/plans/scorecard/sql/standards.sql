-- The lab-wide cut points; direction is 1 where higher is better.
SELECT metric, CAST(standard AS DECIMAL(18, 4)) AS standard, direction
FROM (VALUES
    ('revenue', NULL, 1), ('bookings', NULL, 1),
    ('otd', 0.92, 1), ('quality', 0.95, 1), ('tat', 5, -1), ('remake', 0.05, -1)
) AS cards(metric, standard, direction)
