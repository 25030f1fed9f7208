-- include: _decoded_topic.sql
SELECT server_name, CASE WHEN bot THEN 'Bot' ELSE 'Human' END AS edit_type, CAST(count(*) AS BIGINT) AS count
FROM d GROUP BY 1, 2
