-- uses: case_mart_rows
SELECT report_date, business_unit_l1, business_unit_l2,
       any_value(COLUMNS(* EXCLUDE (report_date, business_unit_l1, business_unit_l2))),
       report_date IN (
           SELECT report_date FROM fact_case_shipped
           WHERE loaded_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND report_date IS NOT NULL
       ) AS refreshed
FROM case_mart_rows
GROUP BY report_date, business_unit_l1, business_unit_l2
