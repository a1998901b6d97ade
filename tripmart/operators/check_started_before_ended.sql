SELECT ride_id, source_file, started_at, ended_at
FROM union_eras
WHERE started_at >= ended_at
