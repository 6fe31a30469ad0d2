WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") value FROM alert_records),
j AS (SELECT CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v FROM d)
SELECT v ->> 'droneID' AS droneID, v ->> 'location' AS location, v ->> 'time' AS time,
       v ->> 'violationCode' AS violationCode, v ->> 'imageID' AS imageID, v ->> 'image' AS image
FROM j
