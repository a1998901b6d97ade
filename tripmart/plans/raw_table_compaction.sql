WITH counted AS (
  SELECT 'legacy' AS schema_era, source_file, count(*) AS n, count(DISTINCT raw) AS different
  FROM (SELECT source_file, to_json(r)::VARCHAR AS raw FROM (SELECT * EXCLUDE (ingestion_timestamp) FROM trips_raw_legacy) r)
  GROUP BY source_file
  UNION ALL
  SELECT 'current', source_file, count(*), count(DISTINCT raw)
  FROM (SELECT source_file, to_json(r)::VARCHAR AS raw FROM (SELECT * EXCLUDE (ingestion_timestamp) FROM trips_raw_current) r)
  GROUP BY source_file
)
SELECT schema_era, nullif(regexp_extract(split_part(source_file, '/', -1), '(\d{6})', 1), '') AS month_key,
       sum(n)::BIGINT AS rows_before, sum(different)::BIGINT AS rows_after
FROM counted
GROUP BY 1, 2
