WITH d AS (SELECT DISTINCT server_name, title, bot, "user", "timestamp" FROM edits
           WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL),
g AS (SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY "user" ORDER BY "timestamp") AS gap FROM d),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY "user" ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid FROM g),
sessions AS (SELECT "user", count(*) AS edits, max("timestamp") - min("timestamp") AS span FROM s GROUP BY "user", sid),
flags AS (SELECT "user", coalesce(bool_or(bot), false) AS is_flagged FROM edits WHERE "user" IS NOT NULL GROUP BY 1)
SELECT is_flagged, CAST(count(DISTINCT sessions."user") AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS sessions,
       avg(edits) AS avg_edits, avg(span) AS avg_seconds, max(span) AS max_seconds
FROM sessions JOIN flags USING ("user") GROUP BY is_flagged
