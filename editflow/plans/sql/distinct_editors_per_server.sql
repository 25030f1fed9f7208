SELECT server_name, CAST(count(*) AS BIGINT) AS edits, CAST(count(DISTINCT "user") AS BIGINT) AS editors,
       CAST(count(DISTINCT "user") FILTER (WHERE bot) AS BIGINT) AS flagged_editors
FROM edits WHERE server_name IS NOT NULL GROUP BY 1
