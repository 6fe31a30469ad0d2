WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", timestamp, value
           FROM topic_records WHERE topic = 'drone-messages'),
j AS (SELECT partition, "offset", timestamp, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v FROM d),
t AS (SELECT partition, "offset", timestamp, v ->> 'droneID' AS droneID, v ->> 'time' AS time FROM j),
p AS (SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND split_part(time, '/', 3) <> '0000' THEN TRY_CAST(split_part(time, '/', 3) || '-' || lpad(split_part(time, '/', 2), 2, '0') || '-' || lpad(split_part(time, '/', 1), 2, '0') AS DATE) END AS date FROM t)
SELECT partition, "offset", droneID, time, date, timestamp AS arrival,
       CAST(CAST(timestamp AS DATE) - date AS INTEGER) AS days_late
FROM p
WHERE date IS NOT NULL AND (CAST(timestamp AS DATE) - date > 1 OR CAST(timestamp AS DATE) - date < 0)
