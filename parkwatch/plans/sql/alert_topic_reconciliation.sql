WITH d AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, value
  FROM (SELECT * FROM topic_records WHERE topic = 'drone-messages' UNION ALL SELECT * FROM alert_records)),
j AS (SELECT topic, decode(value) AS v FROM d
      WHERE value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
m AS (SELECT topic, v ->> 'droneID' AS droneID, v ->> 'location' AS location, v ->> 'time' AS time,
             v ->> 'violationCode' AS violationCode, v ->> 'imageID' AS imageID, v ->> 'image' AS image FROM j)
SELECT droneID, location, time, violationCode, imageID, image,
       count(*) FILTER (topic = 'drone-messages') AS reported, count(*) FILTER (topic != 'drone-messages') AS routed
FROM m WHERE topic != 'drone-messages' OR violationCode = '00'
GROUP BY ALL HAVING reported != routed
