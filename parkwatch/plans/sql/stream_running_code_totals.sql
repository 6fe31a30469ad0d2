WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") value FROM topic_records),
j AS (SELECT (CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END) ->> 'violationCode' AS violationCode FROM d)
SELECT violationCode, count(*) AS total FROM j WHERE violationCode IS NOT NULL GROUP BY violationCode
