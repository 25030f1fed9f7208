WITH s AS (SELECT key, field, value
           FROM (SELECT *, row_number() OVER (PARTITION BY key, field ORDER BY written_at DESC, write_id DESC) AS rn
                 FROM snapshot_writes) WHERE rn = 1),
k AS (SELECT key, bool_and(regexp_full_match(value, ' *[+-]?[0-9]+ *')) AS ok,
             coalesce(max(CASE WHEN field = 'Bot' AND regexp_full_match(value, ' *[+-]?[0-9]+ *') THEN CAST(trim(value) AS BIGINT) END), 0) AS b,
             coalesce(max(CASE WHEN field = 'Human' AND regexp_full_match(value, ' *[+-]?[0-9]+ *') THEN CAST(trim(value) AS BIGINT) END), 0) AS h
      FROM s GROUP BY key)
SELECT key, CASE WHEN ok THEN b + h END AS total, CASE WHEN ok THEN h END AS human, CASE WHEN ok THEN b END AS bot,
       CASE WHEN ok THEN 'So far ' || (b + h) || ' edits have been counted in total, ' || h || ' by humans and '
                         || b || ' by bots; these are cumulative figures since counting began.' END AS sentence
FROM k
