SELECT (SELECT CAST(count(*) AS BIGINT) FROM trips_raw_legacy) AS legacy_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM trips_raw_current) AS current_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM silver_trips) AS silver_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM silver_trips
         WHERE is_complete_trip AND NOT is_over24hour_trip) AS eligible_rows,
       (SELECT CAST(sum(trip_duration_seconds) AS BIGINT) FROM silver_trips
         WHERE is_complete_trip AND NOT is_over24hour_trip) AS eligible_duration_seconds
