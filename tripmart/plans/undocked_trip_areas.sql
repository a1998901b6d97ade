SELECT lat_cell, lng_cell,
       count(*) FILTER (is_start) AS starts, count(*) FILTER (is_start AND undocked) AS undocked_starts,
       count(*) FILTER (NOT is_start) AS ends, count(*) FILTER (NOT is_start AND undocked) AS undocked_ends
FROM (
  SELECT is_start, station_id IS NULL AS undocked,
         round(lat::VARCHAR::DECIMAL(18, 12) * 100)::INT AS lat_cell, round(lng::VARCHAR::DECIMAL(18, 12) * 100)::INT AS lng_cell
  FROM (
    SELECT TRUE AS is_start, start_station_id AS station_id, start_lat AS lat, start_lng AS lng
    FROM silver_trips_keep_incomplete WHERE NOT is_over24hour_trip
    UNION ALL
    SELECT FALSE, end_station_id, end_lat, end_lng
    FROM silver_trips_keep_incomplete WHERE NOT is_over24hour_trip
  )
)
GROUP BY lat_cell, lng_cell
HAVING count(*) FILTER (undocked) > 0
