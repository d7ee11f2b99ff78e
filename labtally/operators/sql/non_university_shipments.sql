-- Dated shipments that name a unit, less those of university accounts.
SELECT shipment.*
FROM fact_case_shipped AS shipment
ANTI JOIN (SELECT * FROM accounts WHERE lower(trim(market_segment, ' ')) = 'university') AS university
    ON trim(shipment.account_id, ' ') = trim(university.account_number, ' ')
WHERE report_date IS NOT NULL AND trim(business_unit_l2, ' ') <> ''
