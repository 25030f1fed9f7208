WITH q AS (SELECT key, as_of FROM (SELECT DISTINCT key FROM snapshot_writes),
           (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-09 00:00:00+00', INTERVAL 15 MINUTE)) AS as_of)),
w AS (SELECT key, field, value, written_at, write_id, time_bucket(INTERVAL 15 MINUTE, written_at - INTERVAL 1 MICROSECOND) + INTERVAL 15 MINUTE AS q
      FROM snapshot_writes WHERE written_at IS NOT NULL),
l AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY key, field, q ORDER BY written_at DESC, write_id DESC) = 1),
s AS (SELECT *, lead(q) OVER (PARTITION BY key, field ORDER BY q) AS until FROM l),
v AS (SELECT q.key, q.as_of, s.field, s.key IS NOT NULL OR s.written_at IS NOT NULL AS written,
             CASE WHEN regexp_full_match(s.value, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(s.value) AS BIGINT) END AS n
      FROM q LEFT JOIN s ON q.key IS NOT DISTINCT FROM s.key AND s.q <= q.as_of AND (s.until IS NULL OR s.until > q.as_of)),
g AS (SELECT key, as_of, count_if(written) AS fields, count_if(written AND n IS NULL) AS bad,
             coalesce(max(n) FILTER (field = 'Bot'), 0) AS b, coalesce(max(n) FILTER (field = 'Human'), 0) AS h
      FROM v GROUP BY ALL),
r AS (SELECT *, CASE WHEN fields = 0 THEN 'waiting' WHEN bad > 0 THEN 'error' ELSE 'ready' END AS status FROM g)
SELECT key, as_of, status, CASE WHEN status = 'ready' THEN b END AS bot_count, CASE WHEN status = 'ready' THEN h END AS human_count,
       CASE WHEN status = 'ready' THEN CASE WHEN b + h > 0 THEN b / (b + h) * 100 ELSE 0.0::DOUBLE END END AS bot_percent,
       CASE WHEN status = 'ready' THEN CASE WHEN b + h > 0 THEN h / (b + h) * 100 ELSE 0.0::DOUBLE END END AS human_percent
FROM r
