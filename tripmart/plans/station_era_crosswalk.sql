WITH station AS (
  SELECT schema_era, station_id, radians(avg(lat)) AS lat, radians(avg(lng)) AS lng
  FROM (
    SELECT schema_era, start_station_id AS station_id, start_lat AS lat, start_lng AS lng FROM silver_trips
    UNION ALL
    SELECT schema_era, end_station_id, end_lat, end_lng FROM silver_trips
  )
  GROUP BY schema_era, station_id
), pair AS (
  SELECT l.station_id AS legacy_station_id, c.station_id AS current_station_id,
         round(2 * 6371000 * asin(sqrt(pow(sin((l.lat - c.lat) / 2), 2)
               + cos(l.lat) * cos(c.lat) * pow(sin((l.lng - c.lng) / 2), 2))))::INT AS distance_m
  FROM station l JOIN station c ON l.schema_era = 'legacy' AND c.schema_era = 'current'
)
SELECT legacy_station_id, current_station_id, distance_m
FROM pair WHERE distance_m <= 100
QUALIFY row_number() OVER (PARTITION BY legacy_station_id ORDER BY distance_m, current_station_id) = 1
