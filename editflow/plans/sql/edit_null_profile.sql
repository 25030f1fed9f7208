SELECT 'server_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(server_name) AS BIGINT) AS nulls, CAST(count(DISTINCT server_name) AS BIGINT) AS distinct_values FROM edits
UNION ALL SELECT 'title', count(*), count(*) - count(title), count(DISTINCT title) FROM edits
UNION ALL SELECT 'bot', count(*), count(*) - count(bot), count(DISTINCT bot) FROM edits
UNION ALL SELECT 'user', count(*), count(*) - count("user"), count(DISTINCT "user") FROM edits
UNION ALL SELECT 'timestamp', count(*), count(*) - count("timestamp"), count(DISTINCT "timestamp") FROM edits
UNION ALL SELECT '*', (SELECT count(*) FROM edits),
       (SELECT count(*) FROM edits WHERE server_name IS NULL OR title IS NULL OR bot IS NULL OR "user" IS NULL OR "timestamp" IS NULL),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM edits))
