WITH d AS (SELECT server_name, CAST(to_timestamp(floor("timestamp" / 86400.0) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
                  CAST(count(*) AS BIGINT) AS edits, CAST(count(*) FILTER (WHERE bot) AS BIGINT) AS bot_edits
           FROM edits WHERE server_name IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT server_name, day, edits, bot_edits, bot_edits / edits AS bot_share,
       bot_edits / edits - lag(bot_edits / edits) OVER (PARTITION BY server_name ORDER BY day) AS change
FROM d
