WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") timestamp, value FROM topic_records WHERE topic = 'drone-messages'),
j AS (SELECT timestamp, (CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END) ->> 'droneID' AS droneID, (CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END) ->> 'violationCode' AS code FROM d),
g AS (SELECT droneID, timestamp, code,
             CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY droneID ORDER BY timestamp) < INTERVAL 30 MINUTE
                  THEN 0 ELSE 1 END AS new_session
      FROM j WHERE droneID IS NOT NULL),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY droneID ORDER BY timestamp
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT droneID, min(timestamp) AS session_start, max(timestamp) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS records, count(*) FILTER (WHERE code = '00') AS alerts
FROM s GROUP BY droneID, session
