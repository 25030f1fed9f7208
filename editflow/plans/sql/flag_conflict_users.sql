WITH u AS (SELECT "user", CAST(count(*) FILTER (WHERE bot) AS BIGINT) AS true_edits,
                  CAST(count(*) FILTER (WHERE NOT bot) AS BIGINT) AS false_edits,
                  CAST(count(*) FILTER (WHERE bot IS NULL) AS BIGINT) AS null_edits
           FROM edits WHERE "user" IS NOT NULL GROUP BY 1)
SELECT *, true_edits / (true_edits + false_edits) AS share_true
FROM u WHERE true_edits > 0 AND false_edits > 0
