WITH d AS (SELECT DISTINCT server_name, title, bot, "user", "timestamp" FROM edits
           WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL),
g AS (SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY "user" ORDER BY "timestamp") AS gap FROM d),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY "user" ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT "user", min("timestamp") AS session_start, max("timestamp") AS session_end,
       CAST(count(*) AS BIGINT) AS edits, CAST(count(DISTINCT server_name) AS BIGINT) AS sites,
       coalesce(bool_or(bot), false) AS flagged
FROM s GROUP BY "user", sid
