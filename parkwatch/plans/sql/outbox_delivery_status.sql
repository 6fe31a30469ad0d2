WITH notes AS (SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", timestamp AS alerted_at FROM alert_records
               WHERE value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
tries AS (SELECT DISTINCT ON (attempt_id) * FROM alert_mail_log),
sums AS (SELECT partition, "offset", count(*) AS attempts, coalesce(bool_or(lower(status) = 'delivered'), false) AS ok,
                min(finished_at) FILTER (lower(status) = 'delivered') AS delivered_at FROM tries GROUP BY ALL)
SELECT n.partition, n."offset", alerted_at, coalesce(attempts, 0) AS attempts,
       CASE WHEN ok THEN 'delivered' WHEN attempts > 0 THEN 'failed' ELSE 'not_sent' END AS status, delivered_at
FROM notes n LEFT JOIN sums s ON s.partition = n.partition AND s."offset" = n."offset"
