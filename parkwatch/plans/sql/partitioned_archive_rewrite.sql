SELECT droneID, location, time, violationCode, imageID, image FROM message_archive
