SELECT write_id, key, field, value, written_at,
       row_number() OVER (PARTITION BY key, field ORDER BY written_at DESC, write_id DESC) = 1 AS is_current
FROM snapshot_writes
QUALIFY NOT regexp_full_match(value, ' *[+-]?[0-9]+ *')
