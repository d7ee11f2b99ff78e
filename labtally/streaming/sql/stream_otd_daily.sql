-- uses: otd_daily_l2_ops
SELECT * FROM otd_daily_l2_ops
