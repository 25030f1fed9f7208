-- include: _checked_feed.sql
SELECT edit_type, CAST(count(*) AS BIGINT) AS count FROM a WHERE accepted GROUP BY 1
