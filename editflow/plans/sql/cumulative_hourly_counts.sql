WITH h AS (SELECT to_timestamp(floor("timestamp" / 3600.0) * 3600) AS window_start,
                  CASE WHEN bot THEN 'Bot' ELSE 'Human' END AS edit_type, CAST(count(*) AS BIGINT) AS edits
           FROM edits WHERE "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT window_start, edit_type, edits,
       CAST(sum(edits) OVER (PARTITION BY edit_type ORDER BY window_start) AS BIGINT) AS running_edits
FROM h
