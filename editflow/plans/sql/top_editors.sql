WITH u AS (SELECT "user", CAST(count(*) AS BIGINT) AS edits,
                  CAST(count(*) FILTER (WHERE bot) AS BIGINT) AS flagged_edits,
                  CAST(count(DISTINCT server_name) AS BIGINT) AS sites,
                  min("timestamp") AS first_ts, max("timestamp") AS last_ts
           FROM edits WHERE "user" IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY edits DESC, "user") AS rank FROM u)
SELECT CAST(rank AS INTEGER) AS rank, "user", edits, flagged_edits, sites, first_ts, last_ts
FROM r WHERE rank <= 100
