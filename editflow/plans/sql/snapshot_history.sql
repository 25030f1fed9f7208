WITH w AS (SELECT key, written_at, write_id,
                  CASE WHEN field = 'Bot' THEN value END AS b, CASE WHEN field = 'Human' THEN value END AS h
           FROM snapshot_writes),
f AS (SELECT key, written_at, write_id,
             last_value(b IGNORE NULLS) OVER (PARTITION BY key ORDER BY written_at, write_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bot,
             last_value(h IGNORE NULLS) OVER (PARTITION BY key ORDER BY written_at, write_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS human,
             row_number() OVER (PARTITION BY key, written_at ORDER BY write_id DESC) AS rn,
             count(*) OVER (PARTITION BY key, written_at) AS writes
      FROM w)
SELECT key, written_at, bot, human, CAST(writes AS BIGINT) AS writes FROM f WHERE rn = 1
