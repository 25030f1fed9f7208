SELECT CASE WHEN bot THEN 'Bot' ELSE 'Human' END AS edit_type, CAST(count(*) AS BIGINT) AS count
FROM edits GROUP BY 1
