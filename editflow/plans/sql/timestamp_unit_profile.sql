WITH u AS (SELECT "timestamp" AS ts,
                  CASE WHEN "timestamp" IS NULL THEN NULL
                       WHEN "timestamp" >= 1000000000 AND "timestamp" < 100000000000 THEN 'seconds'
                       WHEN "timestamp" >= 1000000000000 AND "timestamp" < 100000000000000 THEN 'milliseconds'
                       ELSE 'other' END AS unit FROM edits)
SELECT unit, CAST(count(*) AS BIGINT) AS rows, min(ts) AS min_value, max(ts) AS max_value,
       CASE unit WHEN 'seconds' THEN to_timestamp(min(ts)) WHEN 'milliseconds' THEN to_timestamp(min(ts) / 1000.0) END AS first_time,
       CASE unit WHEN 'seconds' THEN to_timestamp(max(ts)) WHEN 'milliseconds' THEN to_timestamp(max(ts) / 1000.0) END AS last_time
FROM u GROUP BY unit
