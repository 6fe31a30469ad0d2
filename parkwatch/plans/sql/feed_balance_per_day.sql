WITH r AS (SELECT * FROM topic_records UNION ALL SELECT * FROM alert_records),
d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, timestamp FROM r)
SELECT CAST(timestamp AS DATE) AS day,
       count(CASE WHEN topic = 'drone-messages' THEN 1 END) AS drone,
       count(CASE WHEN topic = 'ticket-messages' THEN 1 END) AS ticket,
       count(CASE WHEN topic = 'drone-alerts' THEN 1 END) AS alerts
FROM d GROUP BY day
