WITH numbers AS (
    SELECT trim(product_number, ' ') AS product_number, count(*) AS line_count,
           CAST(sum(ifnull(price_net, 0)) AS DECIMAL(28, 2)) AS amount
    FROM line_items
    WHERE received_date >= DATE '2024-04-01'
    GROUP BY ALL
), matched AS (
    SELECT *, (
        SELECT count(*) FROM dim_product WHERE product_id = product_number AND trim(business_unit_l2, ' ') <> ''
    ) AS matches
    FROM numbers
)
SELECT product_number, matches,
       CASE WHEN matches >= 2 THEN 'multiple'
            WHEN EXISTS (FROM dim_product WHERE product_id = product_number) THEN 'blank_unit'
            WHEN EXISTS (FROM dim_product WHERE trim(product_id, ' ') = product_number) THEN 'padded_id'
            ELSE 'unknown' END AS reason,
       line_count, amount
FROM matched
WHERE matches <> 1
