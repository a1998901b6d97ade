SELECT station_id, activity_date,
       greatest(0, max(so_far))::BIGINT AS bikes_needed,
       greatest(0, -min(so_far))::BIGINT AS docks_needed
FROM (
  SELECT station_id, CAST(moment AS DATE) AS activity_date,
         sum(sum(bikes)) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment) AS so_far
  FROM (
    SELECT start_station_id AS station_id, started_at AS moment, 1 AS bikes
    FROM silver_trips WHERE is_complete_trip AND NOT is_over24hour_trip
    UNION ALL
    SELECT end_station_id, ended_at, -1
    FROM silver_trips WHERE is_complete_trip AND NOT is_over24hour_trip
  )
  GROUP BY station_id, moment
)
GROUP BY station_id, activity_date
