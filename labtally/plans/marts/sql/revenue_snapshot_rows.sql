SELECT * EXCLUDE (location_id) FROM daily_revenue_l2
