WITH c AS (
  SELECT violationCode, count(violationCode) AS number_of_violations
  FROM message_archive GROUP BY violationCode
)
SELECT CAST(row_number() OVER (ORDER BY number_of_violations DESC, violationCode ASC NULLS LAST) AS INTEGER) AS rank,
       violationCode, number_of_violations
FROM c
ORDER BY number_of_violations DESC, violationCode ASC NULLS LAST
LIMIT 10
