-- include: _checked_feed.sql
SELECT capture_id, line_no, reason, line FROM a WHERE NOT accepted
