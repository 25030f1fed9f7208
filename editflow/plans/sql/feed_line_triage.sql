-- include: _checked_feed.sql
SELECT capture_id, line_no,
       CASE WHEN starts_with(text, 'data: ') THEN 'data' ELSE 'other' END AS kind,
       CASE WHEN starts_with(text, 'data: ') THEN substring(text, 1, 150) || '...' ELSE text END AS preview
FROM a WHERE text IS NOT NULL AND length(text) > 0
