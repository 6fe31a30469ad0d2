SELECT violationCode, count(violationCode) AS number_of_violations
FROM message_archive
GROUP BY violationCode
