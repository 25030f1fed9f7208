WITH u AS (SELECT "user", count(*) AS edits, coalesce(bool_or(bot), false) AS is_flagged
           FROM edits WHERE "user" IS NOT NULL GROUP BY 1)
SELECT CAST(floor(log2(edits) + 1e-9) AS INTEGER) AS bucket, is_flagged,
       CAST(count(*) AS BIGINT) AS users, CAST(sum(edits) AS BIGINT) AS edits
FROM u GROUP BY 1, 2
