SELECT server_name, CASE WHEN bot THEN 'Bot' ELSE 'Human' END AS edit_type,
       CAST(count(*) AS BIGINT) AS edits, CAST(count(DISTINCT "user") AS BIGINT) AS editors
FROM edits GROUP BY 1, 2
