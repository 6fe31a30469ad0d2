WITH r AS (SELECT * FROM topic_records UNION ALL SELECT * FROM alert_records),
d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, value, timestamp FROM r)
SELECT topic, date_trunc('hour', timestamp) AS hour, count(*) AS records,
       sum(coalesce(octet_length(value), 0)) AS bytes
FROM d GROUP BY topic, hour
