WITH c AS (SELECT violationCode, location, count(*) AS violations FROM message_archive
           WHERE violationCode IS NOT NULL AND location IS NOT NULL GROUP BY violationCode, location),
r AS (SELECT violationCode,
             CAST(row_number() OVER (PARTITION BY violationCode ORDER BY violations DESC, location) AS INTEGER) AS rank,
             location, violations FROM c)
SELECT * FROM r WHERE rank <= 3
