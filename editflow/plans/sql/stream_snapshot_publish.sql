-- include: _decoded_topic.sql
SELECT 'edit_counts' AS key, CASE WHEN bot THEN 'Bot' ELSE 'Human' END AS field, CAST(count(*) AS VARCHAR) AS value
FROM d GROUP BY 2
