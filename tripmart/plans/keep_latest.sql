-- Newest copy per ride_id; NULL ids form one group.
SELECT * EXCLUDE (copy_rank) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ride_id
        ORDER BY ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST,
                 rideable_type DESC NULLS LAST, started_at DESC NULLS LAST,
                 ended_at DESC NULLS LAST, trip_duration_seconds DESC NULLS LAST,
                 start_station_id DESC NULLS LAST, start_station_name DESC NULLS LAST,
                 start_lat DESC NULLS LAST, start_lng DESC NULLS LAST,
                 end_station_id DESC NULLS LAST, end_station_name DESC NULLS LAST,
                 end_lat DESC NULLS LAST, end_lng DESC NULLS LAST,
                 rider_type DESC NULLS LAST, bike_id DESC NULLS LAST,
                 schema_era DESC NULLS LAST) AS copy_rank
    FROM union_eras
) WHERE copy_rank = 1
