-- Each unit label in the sources, under every tab that holds it.
WITH labels AS (
    SELECT business_unit_l2 FROM fact_case_shipped
    UNION SELECT business_unit_l2 FROM fact_invoice_line
    UNION SELECT business_unit_l2 FROM daily_revenue_by_bu
    UNION SELECT business_unit_l2 FROM daily_revenue_l2
    UNION SELECT business_unit_l2 FROM otd_daily_l2
    UNION SELECT business_unit_l2 FROM tat_daily_l2
    UNION SELECT trim(business_unit_l2, ' ') FROM dim_product
), units AS (
    SELECT * FROM labels WHERE trim(business_unit_l2, ' ') <> ''
)
SELECT 'all' AS tab_key, business_unit_l2 FROM units
UNION ALL SELECT tab_key, business_unit_l2 FROM units JOIN bu_tabs USING (business_unit_l2)
UNION ALL SELECT 'other', business_unit_l2 FROM units ANTI JOIN bu_tabs USING (business_unit_l2)
