WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", value FROM topic_records)
SELECT topic, partition, "offset",
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN octet_length(value) = 0 THEN 'empty'
            WHEN NOT json_valid(decode(value)) THEN 'malformed'
            WHEN json_type(decode(value)) <> 'OBJECT' THEN 'not_object'
            ELSE 'ok' END AS status
FROM d
