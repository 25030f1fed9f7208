-- include: _checked_feed.sql
SELECT capture_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE reason = 'not_utf8') AS BIGINT) AS not_utf8,
       CAST(count(*) FILTER (WHERE reason = 'blank') AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE reason = 'not_frame') AS BIGINT) AS not_frame,
       CAST(count(*) FILTER (WHERE reason = 'bad_json') AS BIGINT) AS bad_json,
       CAST(count(*) FILTER (WHERE reason = 'not_object') AS BIGINT) AS not_object,
       CAST(count(*) FILTER (WHERE reason = 'missing_key') AS BIGINT) AS missing_key,
       CAST(count(*) FILTER (WHERE accepted) AS BIGINT) AS accepted
FROM a GROUP BY capture_id
