WITH t AS (SELECT location FROM message_archive WHERE location IS NOT NULL AND violationCode IS NOT NULL),
c AS (SELECT location, count(*) AS violations FROM t GROUP BY location)
SELECT location, violations FROM c WHERE violations >= 0.001 * (SELECT count(*) FROM t)
