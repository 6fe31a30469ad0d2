WITH t AS (
  SELECT CASE WHEN droneID IS NOT NULL THEN 'drone' ELSE 'ticket' END AS feed, time, CASE WHEN regexp_full_match(time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND split_part(time, '/', 3) <> '0000' THEN TRY_CAST(CASE WHEN droneID IS NOT NULL THEN split_part(time, '/', 3) || '-' || lpad(split_part(time, '/', 2), 2, '0') || '-' || lpad(split_part(time, '/', 1), 2, '0') ELSE split_part(time, '/', 3) || '-' || lpad(split_part(time, '/', 1), 2, '0') || '-' || lpad(split_part(time, '/', 2), 2, '0') END AS DATE) END AS date
  FROM message_archive
  WHERE coalesce(droneID, location, time, violationCode, imageID, image) IS NOT NULL)
SELECT feed,
       CASE WHEN time IS NULL THEN 'null' WHEN time = '' THEN 'empty'
            WHEN date IS NOT NULL AND regexp_full_match(time, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'padded'
            WHEN date IS NOT NULL THEN 'unpadded' ELSE 'invalid' END AS class,
       count(*) AS rows
FROM t GROUP BY ALL
