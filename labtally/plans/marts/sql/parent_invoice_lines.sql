-- The invoice lines behind the top-level and the analog/digital marts.
SELECT * FROM fact_invoice_line WHERE trim(business_unit_l1, ' ') <> ''
