WITH routes AS (
    SELECT start_station_id, end_station_id, count(*) AS trip_count,
           avg(trip_duration_seconds) AS avg_trip_duration_seconds
    FROM silver_trips
    WHERE is_complete_trip AND NOT is_over24hour_trip
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY start_station_id
                                 ORDER BY trip_count DESC, end_station_id) AS route_rank
    FROM routes
)
SELECT start_station_id, CAST(route_rank AS INTEGER) AS route_rank, end_station_id,
       CAST(trip_count AS BIGINT) AS trip_count, avg_trip_duration_seconds
FROM ranked WHERE route_rank <= 5
