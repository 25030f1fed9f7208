SELECT server_name, title, bot, "user", "timestamp", CAST(count(*) AS BIGINT) AS copies
FROM edits GROUP BY ALL HAVING count(*) >= 2
