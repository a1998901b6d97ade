SELECT ride_id, sum(copies)::BIGINT AS copies, len(list_distinct(flatten(list(loads)))) AS loads,
       count(*) AS versions, max(latest) AS latest_ingestion
FROM (
  SELECT ride_id, count(*) AS copies, max(ingestion_timestamp) AS latest,
         list(ingestion_timestamp) FILTER (ingestion_timestamp IS NOT NULL) AS loads
  FROM union_eras
  GROUP BY ride_id, rideable_type, started_at, ended_at, trip_duration_seconds,
           start_station_id, start_station_name, start_lat, start_lng,
           end_station_id, end_station_name, end_lat, end_lng, rider_type, bike_id
)
GROUP BY ride_id
HAVING sum(copies) > 1
