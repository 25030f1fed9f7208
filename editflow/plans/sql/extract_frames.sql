-- include: _checked_feed.sql
SELECT capture_id, line_no, frame FROM a WHERE frame IS NOT NULL
