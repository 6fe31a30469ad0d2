WITH r AS (SELECT * FROM topic_records UNION ALL SELECT * FROM alert_records),
d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, value FROM r),
j AS (SELECT topic, partition, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v FROM d)
SELECT topic, partition, count(*) AS records,
       count(*) FILTER (WHERE v IS NULL) AS bad,
       count(*) FILTER (WHERE v IS NOT NULL AND len(list_filter(json_keys(v),
           lambda k: k NOT IN ('droneID', 'location', 'time', 'violationCode', 'imageID', 'image'))) > 0) AS extra_members,
       count(*) FILTER (WHERE v IS NOT NULL AND (
           coalesce(json_type(v, '$.droneID'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(v, '$.location'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(v, '$.time'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(v, '$.violationCode'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(v, '$.imageID'), 'NULL') NOT IN ('VARCHAR', 'NULL')
           OR coalesce(json_type(v, '$.image'), 'NULL') NOT IN ('VARCHAR', 'NULL'))) AS non_string,
       count(*) FILTER (WHERE v IS NOT NULL AND (v ->> 'violationCode') IS NULL) AS no_code
FROM j GROUP BY topic, partition
