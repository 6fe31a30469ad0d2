WITH held AS (SELECT topic, partition::BIGINT AS partition, max("offset") AS archived_offset
              FROM (SELECT * FROM topic_records UNION ALL SELECT * FROM alert_records) GROUP BY ALL),
polls AS (SELECT topic, partition, polled_at, end_offset - 1 AS last FROM topic_end_offsets WHERE end_offset IS NOT NULL),
newest AS (SELECT topic, partition, max_by(last, polled_at) AS topic_offset FROM polls GROUP BY ALL),
named AS (SELECT topic, partition FROM held UNION SELECT topic, partition FROM topic_end_offsets),
lags AS (SELECT n.topic, n.partition, archived_offset, topic_offset, greatest(topic_offset - coalesce(archived_offset, -1), 0) AS lag
         FROM named n LEFT JOIN held h ON h.topic = n.topic AND h.partition = n.partition
         LEFT JOIN newest t ON t.topic = n.topic AND t.partition = n.partition)
SELECT topic, partition, archived_offset, topic_offset, CASE WHEN topic_offset IS NOT NULL THEN lag END AS lag,
       CASE WHEN topic_offset IS NOT NULL AND lag > 0 THEN
         (SELECT min(polled_at) FROM polls p WHERE p.topic = lags.topic AND p.partition = lags.partition AND last > coalesce(archived_offset, -1)) END AS behind_since
FROM lags
