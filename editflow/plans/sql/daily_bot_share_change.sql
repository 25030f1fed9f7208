WITH d AS (SELECT CAST(to_timestamp(floor("timestamp" / 86400.0) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
                  CAST(count(*) AS BIGINT) AS edits, CAST(count(*) FILTER (WHERE bot) AS BIGINT) AS bot_edits
           FROM edits WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT day, edits, bot_edits, bot_edits / edits AS bot_share,
       bot_edits / edits - lag(bot_edits / edits) OVER (ORDER BY day) AS change
FROM d
