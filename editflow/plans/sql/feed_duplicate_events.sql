-- include: _checked_feed.sql
SELECT frame, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT capture_id) AS BIGINT) AS captures,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM a WHERE accepted GROUP BY frame HAVING count(*) >= 2
