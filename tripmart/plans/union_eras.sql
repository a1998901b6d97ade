SELECT * FROM conform_legacy
UNION ALL BY NAME
SELECT * FROM conform_current
