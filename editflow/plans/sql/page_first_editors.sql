SELECT server_name, title, min("timestamp") AS first_ts,
       arg_min("user", ("timestamp", "user")) AS first_user,
       CAST(count(DISTINCT "user") AS BIGINT) AS editors, CAST(count(*) AS BIGINT) AS edits
FROM edits
WHERE server_name IS NOT NULL AND title IS NOT NULL AND "user" IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
