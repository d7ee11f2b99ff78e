-- uses: otd_daily_l2_ops, tab_units
SELECT otd_daily_l2_ops.*
FROM otd_daily_l2_ops JOIN tab_units USING (business_unit_l2)
WHERE tab_key = 'other' AND report_date BETWEEN DATE '2025-06-01' AND DATE '2026-05-31'
