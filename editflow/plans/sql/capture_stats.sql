-- include: _checked_feed.sql
SELECT capture_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE octet_length(line) = 0) AS BIGINT) AS blank_lines,
       CAST(count(*) FILTER (WHERE octet_length(line) > 0 AND starts_with(hex(line), '646174613A20')) AS BIGINT) AS data_lines,
       CAST(count(*) FILTER (WHERE octet_length(line) > 0 AND starts_with(hex(line), hex('{"$schema":'))) AS BIGINT) AS bare_lines,
       CAST(count(*) FILTER (WHERE octet_length(line) > 0 AND NOT starts_with(hex(line), '646174613A20')
                              AND NOT starts_with(hex(line), hex('{"$schema":'))) AS BIGINT) AS other_lines,
       CAST(count(*) FILTER (WHERE accepted) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE text IS NULL) AS BIGINT) AS invalid_utf8,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM a GROUP BY capture_id
