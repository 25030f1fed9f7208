WITH k AS (SELECT write_id, key, field, batch_id, written_at, CAST(trim(value) AS BIGINT) AS n
           FROM snapshot_writes WHERE regexp_full_match(value, ' *[+-]?[0-9]+ *')),
p AS (SELECT *, lag(n) OVER (PARTITION BY key, field ORDER BY written_at, write_id) AS previous,
             lag(batch_id) OVER (PARTITION BY key, field ORDER BY written_at, write_id) AS previous_batch_id
      FROM k)
SELECT write_id, key, field, batch_id, written_at, previous, n AS value, previous_batch_id
FROM p WHERE n < previous
