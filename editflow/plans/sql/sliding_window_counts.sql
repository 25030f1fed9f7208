WITH e AS (SELECT "timestamp" AS ts, CASE WHEN bot THEN 'Bot' ELSE 'Human' END AS edit_type
           FROM edits WHERE "timestamp" IS NOT NULL),
w AS (SELECT (floor(ts / 900.0) - k) * 900 AS start_s, edit_type
      FROM e, range(0, 4) AS t(k))
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 3600) AS window_end, edit_type,
       CAST(count(*) AS BIGINT) AS edits
FROM w GROUP BY start_s, edit_type
