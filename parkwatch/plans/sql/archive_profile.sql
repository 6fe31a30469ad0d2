WITH cells AS (
  SELECT unnest(['droneID', 'location', 'time', 'violationCode', 'imageID', 'image']) AS name,
         unnest([droneID, location, time, violationCode, imageID, image]) AS value
  FROM message_archive),
counted AS (SELECT name, value, count(*) AS n FROM cells GROUP BY name, value),
top AS (SELECT name, value, n FROM counted WHERE value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, encode(value)) = 1)
SELECT c.name, coalesce(sum(c.n) FILTER (c.value IS NULL), 0)::BIGINT AS nulls, coalesce(sum(c.n) FILTER (c.value = ''), 0)::BIGINT AS empty,
       coalesce(sum(c.n) FILTER (c.value LIKE ' %' OR c.value LIKE '% '), 0)::BIGINT AS padded, count(c.value) AS distinct_values,
       max(length(c.value)) AS longest, any_value(top.value) AS top_value, coalesce(any_value(top.n), 0) AS top_count
FROM counted c LEFT JOIN top ON top.name = c.name GROUP BY c.name
