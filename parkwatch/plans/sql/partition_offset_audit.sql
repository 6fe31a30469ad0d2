WITH r AS (SELECT * FROM topic_records UNION ALL SELECT * FROM alert_records),
d AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM r),
p AS (SELECT topic, partition, count(*) AS rows, count(DISTINCT "offset") AS records,
             min("offset") AS min_offset, max("offset") AS max_offset,
             min(timestamp) AS min_ts, max(timestamp) AS max_ts
      FROM r GROUP BY topic, partition),
o AS (SELECT a.topic, a.partition, count(*) AS n
      FROM d a JOIN d b ON a.topic = b.topic AND a.partition = b.partition AND b."offset" = a."offset" - 1
      WHERE a.timestamp < b.timestamp GROUP BY a.topic, a.partition)
SELECT p.topic, p.partition, rows, records, rows - records AS repeated_rows, min_offset, max_offset,
       max_offset - min_offset + 1 - records AS missing, min_ts, max_ts, coalesce(o.n, 0) AS out_of_order
FROM p LEFT JOIN o ON o.topic = p.topic AND o.partition = p.partition
