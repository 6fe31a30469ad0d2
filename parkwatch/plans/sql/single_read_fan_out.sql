WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, value FROM topic_records),
j AS (SELECT topic, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v FROM d),
m AS (SELECT topic, v ->> 'droneID' AS droneID, v ->> 'location' AS location, v ->> 'time' AS time,
             v ->> 'violationCode' AS violationCode, v ->> 'imageID' AS imageID, v ->> 'image' AS image FROM j)
SELECT 'archive' AS sink, droneID, location, time, violationCode, imageID, image FROM m
UNION ALL
SELECT 'alerts', droneID, location, time, violationCode, imageID, image FROM m WHERE topic = 'drone-messages' AND violationCode = '00'
