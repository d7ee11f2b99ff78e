-- uses: counted_shipments
WITH loads AS (
    SELECT report_date, date_trunc('hour', make_timestamp(epoch_us(loaded_at))) AS load_hour, is_on_time_delivery,
           (business_unit_l1, business_unit_l2, case_number) AS unit_case
    FROM counted_shipments
    WHERE is_delivery
)
SELECT hours.*, count(DISTINCT unit_case) AS shipped_so_far,
       count(DISTINCT unit_case) FILTER (is_on_time_delivery) AS on_time_so_far,
       on_time_so_far / shipped_so_far AS otd_so_far
FROM (SELECT DISTINCT report_date, load_hour FROM loads) AS hours
JOIN loads ON loads.report_date = hours.report_date AND loads.load_hour <= hours.load_hour
GROUP BY hours.report_date, hours.load_hour
