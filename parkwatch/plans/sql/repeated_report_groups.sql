SELECT droneID, location, time, violationCode, imageID, image, count(*) AS copies
FROM message_archive
WHERE coalesce(droneID, location, time, violationCode, imageID, image) IS NOT NULL
GROUP BY droneID, location, time, violationCode, imageID, image
HAVING count(*) >= 2
