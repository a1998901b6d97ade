-- Any of the day's names is allowed; the job keeps the greatest.
WITH eligible AS (
    SELECT * FROM silver_trips WHERE is_complete_trip AND NOT is_over24hour_trip
), ev AS (
    SELECT start_station_id AS station_id, start_station_name AS station_name,
           CAST(started_at AS DATE) AS activity_date, 1 AS dep
    FROM eligible
    UNION ALL
    SELECT end_station_id, end_station_name, CAST(ended_at AS DATE), 0 FROM eligible
)
SELECT station_id, max(station_name) AS station_name, activity_date,
       CAST(sum(dep) AS BIGINT) AS departure_count,
       CAST(sum(1 - dep) AS BIGINT) AS arrival_count,
       CAST(sum(dep) - sum(1 - dep) AS BIGINT) AS net_flow
FROM ev GROUP BY station_id, activity_date
