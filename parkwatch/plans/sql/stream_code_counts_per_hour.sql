WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") timestamp, value FROM topic_records),
j AS (SELECT timestamp, (CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END) ->> 'violationCode' AS violationCode FROM d)
SELECT date_trunc('hour', timestamp) AS window_start, date_trunc('hour', timestamp) + INTERVAL 1 HOUR AS window_end,
       violationCode, count(*) AS records
FROM j WHERE violationCode IS NOT NULL
GROUP BY ALL
