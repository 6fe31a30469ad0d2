WITH c AS (
  SELECT time, count(violationCode) AS violations_per_date
  FROM message_archive GROUP BY time
)
SELECT CAST(row_number() OVER (ORDER BY violations_per_date DESC, time ASC NULLS LAST) AS INTEGER) AS rank,
       time, violations_per_date
FROM c
ORDER BY violations_per_date DESC, time ASC NULLS LAST
LIMIT 10
