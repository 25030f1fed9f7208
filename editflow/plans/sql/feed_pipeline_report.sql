-- include: _checked_feed.sql
, c2 AS (SELECT CAST(count(*) FILTER (WHERE edit_type = 'Bot') AS BIGINT) AS b,
                CAST(count(*) FILTER (WHERE edit_type = 'Human') AS BIGINT) AS h FROM a),
r AS (SELECT b, h, b + h AS t, CASE WHEN b + h > 0 THEN b / (b + h) * 100 ELSE 0.0 END AS bp,
             CASE WHEN b + h > 0 THEN h / (b + h) * 100 ELSE 0.0 END AS hp FROM c2)
SELECT 'edit_counts' AS key, 'ready' AS status, b AS bot_count, h AS human_count, t AS total_count,
       bp AS bot_percent, hp AS human_percent,
       'Total Edits Processed: ' || format('{:,}', t) AS total_line,
       'Human Edits: ' || format('{:,}', h) || ' (' || printf('%.1f', hp) || '%)' AS human_line,
       'Bot Edits: ' || format('{:,}', b) || ' (' || printf('%.1f', bp) || '%)' AS bot_line
FROM r
