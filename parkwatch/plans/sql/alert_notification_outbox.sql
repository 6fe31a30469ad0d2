WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", value FROM alert_records),
j AS (SELECT partition, "offset", CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS v FROM d),
f AS (SELECT partition, "offset",
             replace(replace(replace(coalesce(v ->> 'droneID', ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS d,
             replace(replace(replace(coalesce(v ->> 'violationCode', ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS c,
             replace(replace(replace(coalesce(v ->> 'time', ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS t,
             replace(replace(replace(coalesce(v ->> 'location', ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS l
      FROM j WHERE v IS NOT NULL)
SELECT partition, "offset", 'alerts@parkwatch.invalid' AS recipient, 'Drone Alerting' AS subject,
       'text/html' AS content_type,
       '<html><body><h1>An alert was detected from ' || d || ': </h1> <br><h3>Violation code : ' || c
         || '<br>Violation Time : ' || t || '<br>Location : ' || l || '<br></h3><br></body></html>' AS body
FROM f
