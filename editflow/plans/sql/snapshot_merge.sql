SELECT key, field, value, write_id, batch_id, written_at
FROM (SELECT *, row_number() OVER (PARTITION BY key, field ORDER BY written_at DESC, write_id DESC) AS rn
      FROM snapshot_writes)
WHERE rn = 1
