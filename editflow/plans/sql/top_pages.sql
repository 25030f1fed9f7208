WITH p AS (SELECT server_name, title, CAST(count(*) AS BIGINT) AS edits,
                  CAST(count(*) FILTER (WHERE bot) AS BIGINT) AS bot_edits
           FROM edits WHERE server_name IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY edits DESC, title) AS rank FROM p)
SELECT server_name, CAST(rank AS INTEGER) AS rank, title, edits, bot_edits FROM r WHERE rank <= 10
