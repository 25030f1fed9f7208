-- include: _checked_feed.sql
, l AS (SELECT capture_id, received_at, CAST(json_extract(vframe, '$.timestamp') AS BIGINT) AS ts
        FROM a WHERE accepted AND json_type(vframe, '$.timestamp') IN ('BIGINT', 'UBIGINT'))
SELECT capture_id, to_timestamp((epoch_us(received_at) // 3600000000) * 3600) AS hour,
       CAST(count(*) AS BIGINT) AS lines,
       min(epoch_us(received_at) // 1000 - ts * 1000) AS min_lag_ms,
       max(epoch_us(received_at) // 1000 - ts * 1000) AS max_lag_ms,
       avg(epoch_us(received_at) // 1000 - ts * 1000) AS avg_lag_ms
FROM l GROUP BY 1, 2
