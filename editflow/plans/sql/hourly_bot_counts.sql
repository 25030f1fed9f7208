SELECT to_timestamp(floor("timestamp" / 3600.0) * 3600) AS window_start,
       CASE WHEN bot THEN 'Bot' ELSE 'Human' END AS edit_type,
       CAST(count(*) AS BIGINT) AS edits, CAST(count(DISTINCT "user") AS BIGINT) AS editors
FROM edits WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
