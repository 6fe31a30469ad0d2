WITH t AS (SELECT violationCode, CAST(date_trunc('month', CASE WHEN regexp_full_match(time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND split_part(time, '/', 3) <> '0000' THEN TRY_CAST(CASE WHEN droneID IS NOT NULL THEN split_part(time, '/', 3) || '-' || lpad(split_part(time, '/', 2), 2, '0') || '-' || lpad(split_part(time, '/', 1), 2, '0') ELSE split_part(time, '/', 3) || '-' || lpad(split_part(time, '/', 1), 2, '0') || '-' || lpad(split_part(time, '/', 2), 2, '0') END AS DATE) END) AS DATE) AS month
           FROM message_archive WHERE violationCode IS NOT NULL),
c AS (SELECT month, violationCode, count(*) AS violations FROM t WHERE month IS NOT NULL GROUP BY month, violationCode),
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY violations DESC, violationCode) AS INTEGER) AS rank,
             violationCode, violations FROM c)
SELECT * FROM r WHERE rank <= 3
