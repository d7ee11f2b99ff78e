SELECT * EXCLUDE (business_unit_l1, location_id), business_unit_l1 FROM otd_daily_l2
