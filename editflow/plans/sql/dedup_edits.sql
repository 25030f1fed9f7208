SELECT DISTINCT server_name, title, bot, "user", "timestamp" FROM edits
