SELECT * FROM union_eras
WHERE start_lat BETWEEN 40.4 AND 41.0 AND end_lat BETWEEN 40.4 AND 41.0
  AND start_lng BETWEEN -74.3 AND -73.6 AND end_lng BETWEEN -74.3 AND -73.6
