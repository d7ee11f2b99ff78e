-- uses: attributed_lines
WITH loads AS (
    SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, business_unit_l2,
           CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) AS load_date, CAST(sum(price) AS DECIMAL(28, 2)) AS added
    FROM attributed_lines
    GROUP BY ALL
)
SELECT own.*,
       CAST(sum(if(other.load_date <= own.load_date, other.added, 0)) AS DECIMAL(28, 2)) AS bookings_so_far,
       CAST(sum(if(other.load_date > own.load_date, other.added, 0)) AS DECIMAL(28, 2)) AS still_to_come,
       own.load_date > last_day(own.month_start) AS after_close
FROM loads AS own JOIN loads AS other USING (month_start, business_unit_l2)
GROUP BY ALL
