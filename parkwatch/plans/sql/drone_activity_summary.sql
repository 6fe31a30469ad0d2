SELECT droneID, count(*) AS reports,
       count(CASE WHEN violationCode = '00' THEN 1 END) AS alerts,
       count(DISTINCT location) AS locations,
       count(CASE WHEN imageID = '' OR imageID IS NULL OR image = 'null' OR image IS NULL THEN 1 END) AS without_image,
       min(CASE WHEN regexp_full_match(time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND split_part(time, '/', 3) <> '0000' THEN TRY_CAST(split_part(time, '/', 3) || '-' || lpad(split_part(time, '/', 2), 2, '0') || '-' || lpad(split_part(time, '/', 1), 2, '0') AS DATE) END) AS first_date, max(CASE WHEN regexp_full_match(time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND split_part(time, '/', 3) <> '0000' THEN TRY_CAST(split_part(time, '/', 3) || '-' || lpad(split_part(time, '/', 2), 2, '0') || '-' || lpad(split_part(time, '/', 1), 2, '0') AS DATE) END) AS last_date
FROM message_archive WHERE droneID IS NOT NULL GROUP BY droneID
