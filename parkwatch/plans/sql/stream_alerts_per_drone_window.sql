WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") timestamp, value FROM topic_records WHERE topic = 'drone-messages'),
j AS (SELECT timestamp, (CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END) ->> 'droneID' AS droneID, (CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END) ->> 'violationCode' AS code FROM d),
w AS (SELECT droneID, time_bucket(INTERVAL 15 MINUTE, timestamp) - k * INTERVAL 15 MINUTE AS window_start
      FROM j, range(0, 4) AS t(k) WHERE droneID IS NOT NULL AND code = '00')
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, droneID, count(*) AS alerts
FROM w GROUP BY ALL
