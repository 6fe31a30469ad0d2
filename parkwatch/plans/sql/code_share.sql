WITH c AS (
  SELECT violationCode, count(*) AS violations
  FROM message_archive WHERE violationCode IS NOT NULL GROUP BY violationCode
), s AS (
  SELECT violationCode, violations,
         violations / sum(violations) OVER () AS share,
         CAST(row_number() OVER (ORDER BY violations DESC, violationCode) AS INTEGER) AS rank
  FROM c
)
SELECT violationCode, violations, share, rank,
       sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM s
