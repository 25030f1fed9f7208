WITH s AS (SELECT server_name, CAST(count(*) AS BIGINT) AS edits,
                  CAST(count(*) FILTER (WHERE bot) AS BIGINT) AS bot_edits
           FROM edits WHERE server_name IS NOT NULL GROUP BY 1)
SELECT server_name, edits, bot_edits, bot_edits / edits AS bot_share,
       CAST(dense_rank() OVER (ORDER BY edits DESC) AS INTEGER) AS rank
FROM s
