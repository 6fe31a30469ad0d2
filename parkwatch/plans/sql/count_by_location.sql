SELECT location, count(violationCode) AS violations_per_location
FROM message_archive
GROUP BY location
