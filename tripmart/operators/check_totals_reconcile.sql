WITH g AS (SELECT CAST(sum(trip_count) AS BIGINT) AS gold_total FROM trips_by_station_hour),
     s AS (SELECT CAST(count(*) AS BIGINT) AS silver_total FROM silver_trips
           WHERE is_complete_trip AND NOT is_over24hour_trip)
SELECT gold_total, silver_total FROM g, s WHERE gold_total > silver_total
