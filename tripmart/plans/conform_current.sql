-- Current raw rows as conformed trips (DuckDB).
SELECT
    ride_id,
    rideable_type,
    CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,3}')
         THEN try_strptime(started_at, '%Y-%m-%d %H:%M:%S.%f') END AS started_at,
    CASE WHEN regexp_full_match(ended_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,3}')
         THEN try_strptime(ended_at, '%Y-%m-%d %H:%M:%S.%f') END AS ended_at,
    epoch_us(CASE WHEN regexp_full_match(trim(ended_at, E' \t\n\r'),
                  '\d{4}-\d{2}-\d{2}([T ]\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?')
             THEN try_cast(trim(ended_at, E' \t\n\r') AS TIMESTAMPTZ) END) // 1000000
  - epoch_us(CASE WHEN regexp_full_match(trim(started_at, E' \t\n\r'),
                  '\d{4}-\d{2}-\d{2}([T ]\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?')
             THEN try_cast(trim(started_at, E' \t\n\r') AS TIMESTAMPTZ) END) // 1000000
        AS trip_duration_seconds,
    start_station_id,
    start_station_name,
    CASE WHEN regexp_full_match(trim(start_lat, E' \t\n\r'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(trim(start_lat, E' \t\n\r') AS DOUBLE) END AS start_lat,
    CASE WHEN regexp_full_match(trim(start_lng, E' \t\n\r'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(trim(start_lng, E' \t\n\r') AS DOUBLE) END AS start_lng,
    end_station_id,
    end_station_name,
    CASE WHEN regexp_full_match(trim(end_lat, E' \t\n\r'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(trim(end_lat, E' \t\n\r') AS DOUBLE) END AS end_lat,
    CASE WHEN regexp_full_match(trim(end_lng, E' \t\n\r'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(trim(end_lng, E' \t\n\r') AS DOUBLE) END AS end_lng,
    member_casual AS rider_type,
    CAST(NULL AS VARCHAR) AS bike_id,
    source_file,
    CASE WHEN regexp_full_match(trim(ingestion_timestamp, E' \t\n\r'),
              '\d{4}-\d{2}-\d{2}([T ]\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?')
         THEN CAST(try_cast(trim(ingestion_timestamp, E' \t\n\r') AS TIMESTAMPTZ) AS TIMESTAMP) END
        AS ingestion_timestamp,
    schema_era
FROM trips_raw_current
