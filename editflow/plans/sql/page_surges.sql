WITH e AS (SELECT DISTINCT server_name, title, bot, "user", timestamp FROM edits),
t AS (SELECT server_name, title, coalesce(bot, false) AS is_bot, "user",
             CASE WHEN timestamp >= 1000000000 AND timestamp < 100000000000 THEN timestamp
                  WHEN timestamp >= 1000000000000 AND timestamp < 100000000000000 THEN timestamp // 1000 END AS s
      FROM e),
p AS (SELECT * FROM t WHERE server_name IS NOT NULL AND title IS NOT NULL AND "user" IS NOT NULL AND s IS NOT NULL AND NOT is_bot),
o AS (SELECT DISTINCT server_name, title, s AS opened FROM p),
c AS (SELECT server_name, title, opened, count(DISTINCT "user") AS editors, count(*) AS edits
      FROM o JOIN p USING (server_name, title) WHERE s >= opened AND s < opened + 3600 GROUP BY ALL)
SELECT server_name, title, opened AS surge_start, editors, edits FROM c WHERE editors >= 3
QUALIFY row_number() OVER (PARTITION BY server_name, title ORDER BY editors DESC, opened) = 1
