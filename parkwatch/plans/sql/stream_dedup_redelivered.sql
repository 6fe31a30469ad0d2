WITH r AS (SELECT * FROM topic_records UNION ALL SELECT * FROM alert_records),
d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, value FROM r)
SELECT a.topic, a.partition, a."offset", a.timestamp
FROM d AS a
WHERE a.value IS NULL OR octet_length(a.value) = 0 OR NOT EXISTS (
  SELECT 1 FROM d AS b
  WHERE b.topic = a.topic AND b.value = a.value
    AND ((b.timestamp < a.timestamp AND b.timestamp >= a.timestamp - INTERVAL 10 MINUTE)
         OR (b.timestamp = a.timestamp
             AND (b.partition < a.partition OR (b.partition = a.partition AND b."offset" < a."offset")))))
