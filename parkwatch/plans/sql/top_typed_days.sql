WITH t AS (SELECT CASE WHEN regexp_full_match(time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND split_part(time, '/', 3) <> '0000' THEN TRY_CAST(CASE WHEN droneID IS NOT NULL THEN split_part(time, '/', 3) || '-' || lpad(split_part(time, '/', 2), 2, '0') || '-' || lpad(split_part(time, '/', 1), 2, '0') ELSE split_part(time, '/', 3) || '-' || lpad(split_part(time, '/', 1), 2, '0') || '-' || lpad(split_part(time, '/', 2), 2, '0') END AS DATE) END AS date FROM message_archive WHERE violationCode IS NOT NULL),
c AS (SELECT date, count(*) AS violations FROM t WHERE date IS NOT NULL GROUP BY date)
SELECT CAST(row_number() OVER (ORDER BY violations DESC, date) AS INTEGER) AS rank, date, violations
FROM c ORDER BY violations DESC, date LIMIT 10
