WITH e AS (SELECT DISTINCT server_name, title, bot, "user", timestamp FROM edits),
t AS (SELECT server_name, title, coalesce(bot, false) AS is_bot, "user",
             CASE WHEN timestamp >= 1000000000 AND timestamp < 100000000000 THEN timestamp
                  WHEN timestamp >= 1000000000000 AND timestamp < 100000000000000 THEN timestamp // 1000 END AS s
      FROM e),
p AS (SELECT * FROM t WHERE server_name IS NOT NULL AND title IS NOT NULL AND s IS NOT NULL),
b AS (SELECT DISTINCT server_name, title, s AS bot_s FROM p WHERE is_bot),
w AS (SELECT p.server_name, bot_s - p.s AS wait
      FROM (SELECT * FROM p WHERE NOT is_bot) p ASOF LEFT JOIN b
      ON p.server_name = b.server_name AND p.title = b.title AND p.s < b.bot_s)
SELECT server_name, count(*) AS human_edits, count(wait) AS followed_edits, CAST(median(wait) AS DOUBLE) AS median_wait
FROM w GROUP BY server_name
