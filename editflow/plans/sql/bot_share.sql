WITH c AS (SELECT CAST(count(*) FILTER (WHERE bot) AS BIGINT) AS b,
                  CAST(count(*) FILTER (WHERE bot IS NOT TRUE) AS BIGINT) AS h FROM edits)
SELECT b AS bot_count, h AS human_count, b + h AS total_count,
       CASE WHEN b + h > 0 THEN b / (b + h) * 100 ELSE 0.0 END AS bot_percent,
       CASE WHEN b + h > 0 THEN h / (b + h) * 100 ELSE 0.0 END AS human_percent
FROM c
