WITH last AS (SELECT key, count(*) OVER (PARTITION BY key) AS writes, written_at, batch_id,
                     row_number() OVER (PARTITION BY key ORDER BY written_at DESC, write_id DESC) AS rn
              FROM snapshot_writes)
SELECT key, CAST(writes AS BIGINT) AS writes, written_at AS last_written_at, batch_id AS last_batch_id,
       (epoch_us((SELECT max(written_at) FROM snapshot_writes)) - epoch_us(written_at)) / 1000000.0 AS seconds_behind
FROM last WHERE rn = 1
