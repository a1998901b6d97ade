WITH pieces AS (
  SELECT day::DATE AS day, greatest(started_at, day) AS since, least(ended_at, day + INTERVAL 1 DAY) AS until
  FROM (
    SELECT started_at, ended_at,
           unnest(generate_series(date_trunc('day', started_at), ended_at - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
    FROM silver_trips_keep_incomplete WHERE NOT is_over24hour_trip
  )
), counted AS (
  -- A day's greatest number is reached when some trip starts, or at midnight.
  SELECT day, moment, sum(sum(bikes)) OVER (PARTITION BY day ORDER BY moment) AS bikes
  FROM (SELECT day, since AS moment, 1 AS bikes FROM pieces UNION ALL SELECT day, until, -1 FROM pieces)
  GROUP BY day, moment
), hours AS (
  SELECT day, sum(epoch_us(until) - epoch_us(since)) / 3600000000 AS bike_hours FROM pieces GROUP BY day
)
SELECT day AS activity_date, max(bikes)::BIGINT AS peak_bikes, arg_max(moment, (bikes, -epoch_us(moment))) AS peak_at,
       any_value(bike_hours) AS bike_hours
FROM counted JOIN hours USING (day)
GROUP BY day
