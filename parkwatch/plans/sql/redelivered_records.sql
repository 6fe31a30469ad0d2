WITH r AS (SELECT * FROM topic_records UNION ALL SELECT * FROM alert_records),
d AS (SELECT DISTINCT topic, partition, "offset", value, timestamp FROM r
      WHERE value IS NOT NULL AND octet_length(value) > 0)
SELECT topic, decode(value) AS value, count(*) AS records, count(DISTINCT partition) AS partitions,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM d GROUP BY topic, value HAVING count(*) >= 2
