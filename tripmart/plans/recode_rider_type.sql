SELECT DISTINCT usertype,
       CASE WHEN usertype = 'Subscriber' THEN 'member'
            WHEN usertype = 'Customer' THEN 'casual'
            ELSE lower(usertype) END AS rider_type
FROM trips_raw_legacy
