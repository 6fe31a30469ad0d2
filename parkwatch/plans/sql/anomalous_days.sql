WITH t AS (SELECT CASE WHEN regexp_full_match(time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND split_part(time, '/', 3) <> '0000' THEN TRY_CAST(CASE WHEN droneID IS NOT NULL THEN split_part(time, '/', 3) || '-' || lpad(split_part(time, '/', 2), 2, '0') || '-' || lpad(split_part(time, '/', 1), 2, '0') ELSE split_part(time, '/', 3) || '-' || lpad(split_part(time, '/', 1), 2, '0') || '-' || lpad(split_part(time, '/', 2), 2, '0') END AS DATE) END AS date FROM message_archive WHERE violationCode IS NOT NULL),
c AS (SELECT date, count(*) AS violations FROM t WHERE date IS NOT NULL GROUP BY date),
s AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM c),
d AS (SELECT s.date, coalesce(c.violations, 0) AS violations FROM s LEFT JOIN c ON c.date = s.date),
w AS (SELECT date, violations, row_number() OVER (ORDER BY date) AS n,
             avg(violations) OVER (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean_28d,
             stddev_pop(violations) OVER (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS std_28d
      FROM d)
SELECT date, violations, mean_28d, std_28d FROM w WHERE n > 28 AND violations > mean_28d + 3 * std_28d
