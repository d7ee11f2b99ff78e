-- Booking lines paired with each catalog row that gives them a unit.
SELECT line.received_date AS report_date, line.loaded_at, product.product_id,
       trim(product.business_unit_l1, ' ') AS business_unit_l1,
       trim(product.business_unit_l2, ' ') AS business_unit_l2,
       ifnull(line.price_net, 0) AS price
FROM dim_product AS product
JOIN line_items AS line ON trim(line.product_number, ' ') = product.product_id
WHERE trim(product.business_unit_l2, ' ') <> '' AND line.received_date >= DATE '2024-04-01'
