WITH c AS (
  SELECT location, count(violationCode) AS violations_per_location
  FROM message_archive GROUP BY location
)
SELECT CAST(row_number() OVER (ORDER BY violations_per_location DESC, location ASC NULLS LAST) AS INTEGER) AS rank,
       location, violations_per_location
FROM c
ORDER BY violations_per_location DESC, location ASC NULLS LAST
LIMIT 5
