-- include: _checked_feed.sql
SELECT capture_id, line_no, frame,
       CASE json_type(vframe) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
FROM a WHERE vframe IS NOT NULL
