SELECT * FROM union_eras WHERE started_at < ended_at
