WITH raw AS (
    SELECT schema_era, source_file FROM trips_raw_legacy
    UNION ALL
    SELECT schema_era, source_file FROM trips_raw_current
), r AS (
    SELECT schema_era,
           NULLIF(regexp_extract(string_split(source_file, '/')[-1], '(\d{6})', 1), '') AS month_key,
           CAST(count(*) AS BIGINT) AS raw_rows
    FROM raw GROUP BY ALL
), s AS (
    SELECT schema_era,
           NULLIF(regexp_extract(string_split(source_file, '/')[-1], '(\d{6})', 1), '') AS month_key,
           count(*) AS silver_rows,
           count(*) FILTER (WHERE is_complete_trip AND NOT is_over24hour_trip) AS eligible_rows
    FROM silver_trips GROUP BY ALL
)
SELECT r.schema_era, r.month_key, r.raw_rows,
       CAST(COALESCE(s.silver_rows, 0) AS BIGINT) AS silver_rows,
       CAST(COALESCE(s.eligible_rows, 0) AS BIGINT) AS eligible_rows
FROM r LEFT JOIN s
  ON r.schema_era IS NOT DISTINCT FROM s.schema_era AND r.month_key IS NOT DISTINCT FROM s.month_key
