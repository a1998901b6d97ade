-- Legacy raw rows as conformed trips (DuckDB).  Each Spark parse is restated
-- with a regex guard, since DuckDB's parsers accept more than Spark's.
SELECT
    'legacy' || bikeid || starttime AS ride_id,
    CAST(NULL AS VARCHAR) AS rideable_type,
    COALESCE(
        CASE WHEN regexp_full_match(starttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,4}')
             THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S.%f') END,
        CASE WHEN regexp_full_match(starttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S') END,
        CASE WHEN regexp_full_match(starttime, '\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(starttime, '%m/%d/%Y %H:%M:%S') END,
        CASE WHEN regexp_full_match(starttime, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
             THEN try_strptime(starttime, '%m/%d/%Y %H:%M') END
    ) AS started_at,
    COALESCE(
        CASE WHEN regexp_full_match(stoptime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,4}')
             THEN try_strptime(stoptime, '%Y-%m-%d %H:%M:%S.%f') END,
        CASE WHEN regexp_full_match(stoptime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(stoptime, '%Y-%m-%d %H:%M:%S') END,
        CASE WHEN regexp_full_match(stoptime, '\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(stoptime, '%m/%d/%Y %H:%M:%S') END,
        CASE WHEN regexp_full_match(stoptime, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
             THEN try_strptime(stoptime, '%m/%d/%Y %H:%M') END
    ) AS ended_at,
    CASE WHEN regexp_full_match(trim(tripduration, E' \t\n\r'), '[+-]?\d+')
         THEN try_cast(trim(tripduration, E' \t\n\r') AS BIGINT) END AS trip_duration_seconds,
    start_station_id,
    start_station_name,
    CASE WHEN regexp_full_match(trim(start_station_latitude, E' \t\n\r'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(trim(start_station_latitude, E' \t\n\r') AS DOUBLE) END AS start_lat,
    CASE WHEN regexp_full_match(trim(start_station_longitude, E' \t\n\r'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(trim(start_station_longitude, E' \t\n\r') AS DOUBLE) END AS start_lng,
    end_station_id,
    end_station_name,
    CASE WHEN regexp_full_match(trim(end_station_latitude, E' \t\n\r'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(trim(end_station_latitude, E' \t\n\r') AS DOUBLE) END AS end_lat,
    CASE WHEN regexp_full_match(trim(end_station_longitude, E' \t\n\r'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(trim(end_station_longitude, E' \t\n\r') AS DOUBLE) END AS end_lng,
    CASE WHEN usertype = 'Subscriber' THEN 'member'
         WHEN usertype = 'Customer' THEN 'casual'
         ELSE lower(usertype) END AS rider_type,
    bikeid AS bike_id,
    source_file,
    CASE WHEN regexp_full_match(trim(ingestion_timestamp, E' \t\n\r'),
              '\d{4}-\d{2}-\d{2}([T ]\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?')
         THEN CAST(try_cast(trim(ingestion_timestamp, E' \t\n\r') AS TIMESTAMPTZ) AS TIMESTAMP) END
        AS ingestion_timestamp,
    schema_era
FROM trips_raw_legacy
