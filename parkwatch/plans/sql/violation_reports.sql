WITH code AS (SELECT violationCode AS key, count(violationCode) AS count FROM message_archive GROUP BY violationCode),
day AS (SELECT time AS key, count(violationCode) AS count FROM message_archive GROUP BY time),
loc AS (SELECT location AS key, count(violationCode) AS count FROM message_archive GROUP BY location)
SELECT * FROM (SELECT 'top10Viol' AS report, key, count FROM code ORDER BY count DESC, key ASC NULLS LAST LIMIT 10)
UNION ALL SELECT 'violPerDate' AS report, key, count FROM day
UNION ALL SELECT * FROM (SELECT 'topViolPerDate' AS report, key, count FROM day ORDER BY count DESC, key ASC NULLS LAST LIMIT 10)
UNION ALL SELECT * FROM (SELECT 'topViolPerLoc' AS report, key, count FROM loc ORDER BY count DESC, key ASC NULLS LAST LIMIT 5)
