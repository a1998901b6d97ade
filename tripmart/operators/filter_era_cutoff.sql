SELECT * FROM union_eras
WHERE NOT (schema_era = 'current' AND started_at < TIMESTAMP '2020-01-01 00:00:00')
