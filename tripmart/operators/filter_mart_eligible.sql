SELECT * FROM silver_trips WHERE is_complete_trip AND NOT is_over24hour_trip
