-- The rows of the three case marts, each measure under a name of its own.
-- uses: otd_daily_l2_ops, tat_daily_l2_ops, remake_daily_l2_ops
SELECT * RENAME (shipped_case_count AS otd_shipped, on_time_case_count AS otd_on_time) FROM otd_daily_l2_ops
UNION ALL BY NAME
SELECT * RENAME (case_count AS tat_cases) FROM tat_daily_l2_ops
UNION ALL BY NAME
SELECT * RENAME (shipped_case_count AS remake_shipped, remake_case_count AS remakes,
                 lab_fault_remake_count AS lab_faults)
FROM remake_daily_l2_ops
