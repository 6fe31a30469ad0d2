WITH t AS (
  SELECT droneID, violationCode,
         CASE WHEN imageID = '' AND image = 'null' THEN 'no_image'
              WHEN regexp_full_match(imageID, '[0-9]+') AND image <> '' AND image <> 'null' THEN 'with_image'
              ELSE 'inconsistent' END AS cls
  FROM message_archive WHERE droneID IS NOT NULL)
SELECT droneID,
       count(CASE WHEN cls = 'with_image' THEN 1 END) AS with_image,
       count(CASE WHEN cls = 'no_image' THEN 1 END) AS no_image,
       count(CASE WHEN cls = 'inconsistent' THEN 1 END) AS inconsistent,
       count(CASE WHEN cls = 'no_image' AND violationCode = '00' THEN 1 END) AS alerts_without_image
FROM t GROUP BY droneID
