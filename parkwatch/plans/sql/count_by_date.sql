SELECT time, count(violationCode) AS violations_per_date
FROM message_archive
GROUP BY time
