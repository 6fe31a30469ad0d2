SELECT droneID, location, time, violationCode, imageID, image
FROM message_archive
WHERE droneID IS NOT NULL AND violationCode = '00'
