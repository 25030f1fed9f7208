WITH s AS (SELECT key, field, value
           FROM (SELECT *, row_number() OVER (PARTITION BY key, field ORDER BY written_at DESC, write_id DESC) AS rn
                 FROM snapshot_writes) WHERE rn = 1),
good AS (SELECT key FROM s GROUP BY key HAVING bool_and(regexp_full_match(value, ' *[+-]?[0-9]+ *'))),
c AS (SELECT key, field, CAST(trim(value) AS BIGINT) AS count FROM s WHERE key IN (SELECT key FROM good)),
t AS (SELECT key, sum(count) AS total FROM c GROUP BY key)
SELECT key, field, count, CASE WHEN total <> 0 THEN count / total END AS share, field = 'Bot' AS highlighted
FROM c JOIN t USING (key)
