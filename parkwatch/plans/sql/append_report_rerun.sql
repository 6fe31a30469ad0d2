WITH c AS (SELECT violationCode, CAST(count(violationCode) AS VARCHAR) AS number_of_violations
           FROM message_archive GROUP BY violationCode)
SELECT * FROM c UNION ALL SELECT * FROM c
