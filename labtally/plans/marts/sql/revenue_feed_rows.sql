SELECT * EXCLUDE (location_id) FROM daily_revenue_by_bu
