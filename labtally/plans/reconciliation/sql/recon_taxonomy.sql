WITH taxonomy AS (
    SELECT parent, unnest(units) AS unit
    FROM (VALUES
        ('Full Arch', ['Full Arch']),
        ('High Esthetics', ['High Esthetics']),
        ('Restorative', ['Crown & Bridge', 'Implant']),
        ('Removable', ['Analog Denture', 'Nightguard', 'Printed Product']),
        ('Other', ['Hardware', 'Samples', 'Model', 'Other', 'Shipping', 'Alloy'])
    ) AS parents(parent, units)
), labels AS (
    SELECT 'fact_case_shipped' AS table_name, business_unit_l1, business_unit_l2 FROM fact_case_shipped
    UNION ALL SELECT 'fact_invoice_line', business_unit_l1, business_unit_l2 FROM fact_invoice_line
    UNION ALL SELECT 'dim_product', business_unit_l1, business_unit_l2 FROM dim_product
), pairs AS (
    SELECT *, trim(business_unit_l1, ' ') AS l1, trim(business_unit_l2, ' ') AS l2, count(*) AS row_count
    FROM labels
    GROUP BY ALL
)
SELECT table_name, business_unit_l1, business_unit_l2, row_count,
       CASE WHEN ifnull(l2, '') = '' THEN 'blank_l2'
            WHEN unit IS NULL THEN 'unknown_l2'
            WHEN ifnull(l1, '') = '' THEN 'blank_l1'
            WHEN l1 <> parent THEN 'wrong_parent'
            WHEN l1 <> business_unit_l1 OR l2 <> business_unit_l2 THEN 'padded'
            ELSE 'ok' END AS verdict
FROM pairs LEFT JOIN taxonomy ON unit = l2
