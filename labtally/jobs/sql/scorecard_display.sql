-- uses: ops_rows
WITH rounded AS (
    SELECT tab_key, CAST(round(sum(revenue)) AS HUGEINT) AS dollars,
           CAST(round(1000 * sum(otd_on_time) / nullif(sum(otd_shipped), 0)) / 10 AS DECIMAL(18, 1)) AS otd,
           CAST(round(1000 * sum(remake_shipped - lab_faults) / nullif(sum(remake_shipped), 0)) / 10 AS DECIMAL(18, 1))
               AS quality,
           CAST(round(10 * sum(tat_sum) / nullif(sum(tat_cases), 0)) / 10 AS DECIMAL(18, 1)) AS tat
    FROM ops_rows
    WHERE month_start = DATE '2026-05-01'
    GROUP BY ALL
)
SELECT tab_key, tab_pos, tab_label,
       ifnull(if(dollars < 0, '-$', '$') || format('{:,}', abs(dollars)), '—') AS revenue_text,
       ifnull(otd || '%', '—') AS otd_text,
       ifnull(quality || '%', '—') AS quality_text,
       ifnull(CAST(tat AS VARCHAR), '—') AS tat_text
FROM bu_tabs LEFT JOIN rounded USING (tab_key)
ORDER BY tab_pos
