WITH c AS (
  SELECT location, count(*) AS alerts, count(DISTINCT droneID) AS drones
  FROM message_archive
  WHERE droneID IS NOT NULL AND violationCode = '00' AND location IS NOT NULL
  GROUP BY location)
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, location) AS INTEGER) AS rank, location, alerts, drones
FROM c ORDER BY alerts DESC, location LIMIT 10
