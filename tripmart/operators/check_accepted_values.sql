SELECT rider_type AS value, CAST(count(*) AS BIGINT) AS n
FROM union_eras
WHERE rider_type IS NOT NULL AND rider_type NOT IN ('member', 'casual')
GROUP BY rider_type
