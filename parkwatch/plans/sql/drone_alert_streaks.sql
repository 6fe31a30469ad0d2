WITH d AS (SELECT DISTINCT droneID, CASE WHEN regexp_full_match(time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND split_part(time, '/', 3) <> '0000' THEN TRY_CAST(split_part(time, '/', 3) || '-' || lpad(split_part(time, '/', 2), 2, '0') || '-' || lpad(split_part(time, '/', 1), 2, '0') AS DATE) END AS day FROM message_archive
           WHERE droneID IS NOT NULL AND violationCode = '00'),
i AS (SELECT droneID, day, day - CAST(row_number() OVER (PARTITION BY droneID ORDER BY day) AS INTEGER) AS island
      FROM d WHERE day IS NOT NULL),
r AS (SELECT droneID, count(*) AS length, min(day) AS start FROM i GROUP BY droneID, island)
SELECT droneID, CAST(arg_max(length, (length, -epoch(start))) AS INTEGER) AS longest_streak,
       arg_max(start, (length, -epoch(start))) AS streak_start, sum(length) AS alert_days
FROM r GROUP BY droneID
